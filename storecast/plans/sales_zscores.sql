-- Global z-score of every curated week.
WITH m AS (SELECT count(weekly_sales) AS n, avg(weekly_sales) AS mu, stddev_samp(weekly_sales) AS s FROM curated)
SELECT store, date, weekly_sales,
       CASE WHEN n >= 2 AND s > 0 THEN (weekly_sales - mu) / s END AS z_score
FROM curated, m
