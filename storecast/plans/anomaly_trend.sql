-- The five largest |z| weeks with their seven-row rolling mean.
WITH m AS (SELECT count(weekly_sales) AS n, avg(weekly_sales) AS mu, stddev_samp(weekly_sales) AS s FROM curated),
z AS (SELECT store, date, weekly_sales, rolling_avg_7,
             CASE WHEN n >= 2 AND s > 0 THEN (weekly_sales - mu) / s END AS z_score FROM curated, m),
r AS (SELECT *, row_number() OVER (ORDER BY abs(z_score) DESC, store, date) AS rank
      FROM z WHERE abs(z_score) > 2.0)
SELECT CAST(rank AS INTEGER) AS rank, store, date, weekly_sales, rolling_avg_7, z_score,
       CASE WHEN z_score > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM r WHERE rank <= 5
