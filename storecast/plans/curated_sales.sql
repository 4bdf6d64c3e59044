-- Curated weekly sales: kept raw rows with calendar parts, per-store rolling
-- mean and lags (filled with the global mean) and the above-median label.
WITH src AS (
    SELECT store,
           date AS date_text,
           CASE WHEN isnan(weekly_sales) THEN NULL ELSE weekly_sales END AS weekly_sales,
           holiday_flag,
           CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
           CASE WHEN isnan(fuel_price) THEN NULL ELSE fuel_price END AS fuel_price,
           CASE WHEN isnan(cpi) THEN NULL ELSE cpi END AS cpi,
           CASE WHEN isnan(unemployment) THEN NULL ELSE unemployment END AS unemployment
    FROM weekly_store_sales
), kept AS (
    SELECT store, strptime(date_text, '%d-%m-%Y')::DATE AS date, weekly_sales, holiday_flag,
           temperature, fuel_price, cpi, unemployment
    FROM src
    WHERE store IS NOT NULL AND date_text IS NOT NULL AND weekly_sales IS NOT NULL
      AND weekly_sales >= 0
), stats AS (
    SELECT avg(weekly_sales) AS mean_sales, median(weekly_sales) AS median_sales FROM kept
), windowed AS (
    SELECT *,
           avg(weekly_sales) OVER w7 AS rolling_avg_7,
           lag(weekly_sales, 1) OVER w AS raw_lag_1,
           lag(weekly_sales, 4) OVER w AS raw_lag_4
    FROM kept
    WINDOW w AS (PARTITION BY store ORDER BY date, weekly_sales, holiday_flag NULLS FIRST,
                 temperature NULLS FIRST, fuel_price NULLS FIRST, cpi NULLS FIRST,
                 unemployment NULLS FIRST),
           w7 AS (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT CAST(store AS INTEGER) AS store, date, weekly_sales, CAST(holiday_flag AS INTEGER) AS holiday_flag,
       temperature, fuel_price, cpi, unemployment,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(weekofyear(date) AS INTEGER) AS week_of_year,
       CAST(year(date) AS INTEGER) AS year,
       rolling_avg_7,
       coalesce(raw_lag_1, mean_sales) AS lag_1,
       coalesce(raw_lag_4, mean_sales) AS lag_4,
       CAST(CASE WHEN weekly_sales > median_sales THEN 1 ELSE 0 END AS INTEGER) AS high_sales
FROM windowed, stats
