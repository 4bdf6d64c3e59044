-- Calendar parts of every raw row with a date.
WITH d AS (SELECT store, strptime(date, '%d-%m-%Y')::DATE AS date FROM weekly_store_sales WHERE date IS NOT NULL)
SELECT store, date,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
       CAST(year(date) AS INTEGER) AS year
FROM d
