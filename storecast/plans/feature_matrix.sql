-- The twelve model features of complete curated rows, in model order.
SELECT day_of_week, month, quarter, week_of_year, holiday_flag, temperature, fuel_price, cpi,
       unemployment, rolling_avg_7, lag_1, lag_4
FROM curated
WHERE temperature IS NOT NULL AND fuel_price IS NOT NULL AND cpi IS NOT NULL AND unemployment IS NOT NULL
  AND holiday_flag IS NOT NULL
