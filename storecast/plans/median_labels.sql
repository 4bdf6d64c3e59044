-- Label against the exact global median.
SELECT store, date, weekly_sales, high_sales FROM curated
