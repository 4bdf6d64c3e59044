-- Seven-row rolling mean of each curated row.
SELECT store, date, weekly_sales, rolling_avg_7 FROM curated
