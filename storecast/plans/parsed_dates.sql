-- Every raw row's store, date text and the day-first parsed date.
SELECT store, date AS date_text, strptime(date, '%d-%m-%Y')::DATE AS date FROM weekly_store_sales
