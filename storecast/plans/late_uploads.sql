-- Accepted upload records landing more than 21 days after their sales week.
-- Acceptance here follows the upload rules: a records array whose every
-- element has the eight fields with whole-number store and holiday flag,
-- numeric measures and a string date.
WITH calls AS (
    SELECT request_id, received_at, body FROM ingest_requests
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.records') = 'ARRAY'
), recs AS (
    SELECT request_id, received_at, r.idx - 1 AS record_index, r.rec
    FROM calls, unnest(json_extract(body, '$.records[*]')) WITH ORDINALITY AS r(rec, idx)
), checked AS (
    SELECT *,
        json_type(rec) = 'OBJECT'
        AND coalesce(json_type(rec, '$.store') IN ('BIGINT', 'UBIGINT')
             OR (json_type(rec, '$.store') = 'DOUBLE' AND CAST(rec->>'$.store' AS DOUBLE) = floor(CAST(rec->>'$.store' AS DOUBLE)))
             OR (json_type(rec, '$.store') = 'VARCHAR' AND regexp_full_match(rec->>'$.store', '[+-]?[0-9]+')), false)
        AND coalesce(json_type(rec, '$.holiday_flag') IN ('BIGINT', 'UBIGINT')
             OR (json_type(rec, '$.holiday_flag') = 'DOUBLE' AND CAST(rec->>'$.holiday_flag' AS DOUBLE) = floor(CAST(rec->>'$.holiday_flag' AS DOUBLE)))
             OR (json_type(rec, '$.holiday_flag') = 'VARCHAR' AND regexp_full_match(rec->>'$.holiday_flag', '[+-]?[0-9]+')), false)
        AND coalesce(json_type(rec, '$.date') = 'VARCHAR', false)
        AND coalesce(json_type(rec, '$.weekly_sales') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             OR (json_type(rec, '$.weekly_sales') = 'VARCHAR' AND regexp_full_match(rec->>'$.weekly_sales', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')), false)
        AND coalesce(json_type(rec, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             OR (json_type(rec, '$.temperature') = 'VARCHAR' AND regexp_full_match(rec->>'$.temperature', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')), false)
        AND coalesce(json_type(rec, '$.fuel_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             OR (json_type(rec, '$.fuel_price') = 'VARCHAR' AND regexp_full_match(rec->>'$.fuel_price', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')), false)
        AND coalesce(json_type(rec, '$.cpi') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             OR (json_type(rec, '$.cpi') = 'VARCHAR' AND regexp_full_match(rec->>'$.cpi', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')), false)
        AND coalesce(json_type(rec, '$.unemployment') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             OR (json_type(rec, '$.unemployment') = 'VARCHAR' AND regexp_full_match(rec->>'$.unemployment', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')), false)
        AS ok
    FROM recs
), accepted AS (
    SELECT r.* FROM checked r
    WHERE request_id IN (SELECT request_id FROM checked GROUP BY request_id HAVING bool_and(ok))
), dated AS (
    SELECT request_id, received_at, record_index, CAST(rec->>'$.store' AS DOUBLE) AS store,
           coalesce(try_strptime(rec->>'$.date', '%d-%m-%Y'), try_strptime(rec->>'$.date', '%Y-%m-%d'))::DATE AS sales_week
    FROM accepted
)
SELECT request_id, CAST(record_index AS INTEGER) AS record_index, CAST(store AS INTEGER) AS store, sales_week,
       received_at AT TIME ZONE 'UTC' AS received_at,
       CAST(date_diff('day', sales_week, CAST(received_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_late
FROM dated
WHERE sales_week IS NOT NULL
  AND date_diff('day', sales_week, CAST(received_at AT TIME ZONE 'UTC' AS DATE)) > 21
