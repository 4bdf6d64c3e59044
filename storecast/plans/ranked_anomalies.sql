-- Every flagged week ranked by |z| descending, then store and date.
WITH m AS (SELECT count(weekly_sales) AS n, avg(weekly_sales) AS mu, stddev_samp(weekly_sales) AS s FROM curated),
z AS (SELECT store, date, weekly_sales,
             CASE WHEN n >= 2 AND s > 0 THEN (weekly_sales - mu) / s END AS z_score FROM curated, m)
SELECT CAST(row_number() OVER (ORDER BY abs(z_score) DESC, store, date) AS INTEGER) AS rank,
       store, date, weekly_sales, z_score, CASE WHEN z_score > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM z WHERE abs(z_score) > 2.0
