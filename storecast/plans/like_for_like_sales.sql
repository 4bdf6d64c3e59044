-- Monthly sales per store, with growth over the weeks that have a figure 364 days earlier.
WITH figures AS (
    SELECT store, date, avg(DISTINCT weekly_sales) AS sales FROM curated GROUP BY ALL
)
SELECT a.store, CAST(date_trunc('month', a.date) AS DATE) AS month,
       count(*) AS n_weeks, sum(a.sales) AS sales, count(b.sales) AS n_comparable,
       sum(CASE WHEN b.sales IS NOT NULL THEN a.sales END) AS comparable_sales,
       sum(b.sales) AS prior_sales,
       sum(CASE WHEN b.sales IS NOT NULL THEN a.sales END) / nullif(sum(b.sales), 0) - 1 AS growth
FROM figures a LEFT JOIN figures b ON b.store = a.store AND b.date = a.date - 364
GROUP BY ALL
