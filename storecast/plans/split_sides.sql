-- Keyed 80/20 split of the complete curated rows.
SELECT store, date, weekly_sales, high_sales,
       CASE WHEN CAST(('0x' || substr(md5('42|' || CAST(store AS VARCHAR) || '|' || strftime(date, '%Y-%m-%d')), 1, 8)) AS BIGINT) % 100 < 20
            THEN 'test' ELSE 'train' END AS split
FROM curated
WHERE temperature IS NOT NULL AND fuel_price IS NOT NULL AND cpi IS NOT NULL AND unemployment IS NOT NULL
  AND holiday_flag IS NOT NULL
