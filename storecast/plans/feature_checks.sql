-- Prediction request validation: all twelve features present.
SELECT request_id,
       day_of_week IS NOT NULL AND month IS NOT NULL AND quarter IS NOT NULL AND week_of_year IS NOT NULL
       AND holiday_flag IS NOT NULL AND temperature IS NOT NULL AND fuel_price IS NOT NULL AND cpi IS NOT NULL
       AND unemployment IS NOT NULL AND rolling_avg_7 IS NOT NULL AND lag_1 IS NOT NULL AND lag_4 IS NOT NULL
       AS accepted,
       list_filter(['day_of_week', 'month', 'quarter', 'week_of_year', 'holiday_flag', 'temperature',
                    'fuel_price', 'cpi', 'unemployment', 'rolling_avg_7', 'lag_1', 'lag_4'],
                   lambda name, i: [day_of_week IS NULL, month IS NULL, quarter IS NULL, week_of_year IS NULL,
                                 holiday_flag IS NULL, temperature IS NULL, fuel_price IS NULL, cpi IS NULL,
                                 unemployment IS NULL, rolling_avg_7 IS NULL, lag_1 IS NULL, lag_4 IS NULL][i])
       AS missing
FROM predict_requests
