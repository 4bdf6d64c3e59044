-- Raw rows with zero or positive sales.
SELECT * FROM weekly_store_sales WHERE weekly_sales >= 0 AND NOT isnan(weekly_sales)
