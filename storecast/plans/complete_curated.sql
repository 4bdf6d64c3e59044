-- Curated rows with every model feature and the label.
SELECT * FROM curated
WHERE day_of_week IS NOT NULL AND month IS NOT NULL AND quarter IS NOT NULL
  AND week_of_year IS NOT NULL AND holiday_flag IS NOT NULL AND temperature IS NOT NULL
  AND fuel_price IS NOT NULL AND cpi IS NOT NULL AND unemployment IS NOT NULL
  AND rolling_avg_7 IS NOT NULL AND lag_1 IS NOT NULL AND lag_4 IS NOT NULL AND high_sales IS NOT NULL
