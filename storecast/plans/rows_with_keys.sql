-- Raw rows with store, date and sales present; NaN sales count as missing.
SELECT * FROM weekly_store_sales
WHERE store IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL AND NOT isnan(weekly_sales)
