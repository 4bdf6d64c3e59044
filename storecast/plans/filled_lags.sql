-- Lags with gaps filled by the global mean of sales.
SELECT store, date, weekly_sales, lag_1, lag_4 FROM curated
