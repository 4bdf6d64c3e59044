-- The top five lines joined by newlines, or the fixed sentence.
WITH m AS (SELECT count(weekly_sales) AS n, avg(weekly_sales) AS mu, stddev_samp(weekly_sales) AS s FROM curated),
z AS (SELECT store, date, weekly_sales,
             CASE WHEN n >= 2 AND s > 0 THEN (weekly_sales - mu) / s END AS z_score FROM curated, m),
r AS (SELECT *, row_number() OVER (ORDER BY abs(z_score) DESC, store, date) AS rank
      FROM z WHERE abs(z_score) > 2.0),
l AS (SELECT rank, 'Date: ' || strftime(date, '%Y-%m-%d') || ' 00:00:00 | Product: N/A | Sales: '
       || CAST(round(CAST(weekly_sales AS DECIMAL(38,10)), 1) AS VARCHAR)
       || ' | Z-score: ' || CAST(round(CAST(z_score AS DECIMAL(38,10)), 2) AS VARCHAR)
       || ' (' || CASE WHEN z_score > 0 THEN 'spike' ELSE 'drop' END || ')' AS line
      FROM r WHERE rank <= 5)
SELECT coalesce(string_agg(line, chr(10) ORDER BY rank),
                'No significant anomalies detected in recent sales data.') AS digest
FROM l
