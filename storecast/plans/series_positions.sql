-- Position of each curated row within its store, in (date, sales) order.
SELECT store, date, weekly_sales,
       CAST(row_number() OVER (PARTITION BY store ORDER BY date, weekly_sales) AS INTEGER) AS row_in_store
FROM curated
