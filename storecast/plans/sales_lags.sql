-- Sales one and four rows back in the store, before filling.
SELECT store, date, weekly_sales,
       lag(weekly_sales, 1) OVER w AS lag_1, lag(weekly_sales, 4) OVER w AS lag_4
FROM curated
WINDOW w AS (PARTITION BY store ORDER BY date, weekly_sales, holiday_flag NULLS FIRST,
             temperature NULLS FIRST, fuel_price NULLS FIRST, cpi NULLS FIRST, unemployment NULLS FIRST)
