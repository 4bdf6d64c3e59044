-- Upload validation: accepted, records array length and the first problem found.
-- Field rules: store and holiday_flag whole numbers (JSON integer, number with zero
-- fraction, or integer text), the five measures numbers or numeric text, date a string.
WITH calls AS (
    SELECT request_id, body,
           body IS NOT NULL AND json_valid(body) AS parsed,
           CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS kind
    FROM ingest_requests
), arrays AS (
    SELECT *, CASE WHEN kind = 'OBJECT' AND json_type(body, '$.records') = 'ARRAY'
                   THEN CAST(json_array_length(body, '$.records') AS INTEGER) END AS n_records
    FROM calls
), recs AS (
    SELECT request_id, r.idx - 1 AS i, r.rec
    FROM arrays, unnest(json_extract(body, '$.records[*]')) WITH ORDINALITY AS r(rec, idx)
    WHERE n_records IS NOT NULL
), fields AS (
    SELECT request_id, i, json_type(rec) = 'OBJECT' AS is_object,
           [f.name FOR f IN [
               {'name': 'store', 'ok': coalesce(
                   (json_type(rec, '$.store') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    AND CAST(rec->>'$.store' AS DOUBLE) = floor(CAST(rec->>'$.store' AS DOUBLE))
                    OR (json_type(rec, '$.store') = 'VARCHAR' AND regexp_full_match(rec->>'$.store', '[+-]?[0-9]+')))
                   AND TRY_CAST(TRY_CAST(rec->>'$.store' AS DOUBLE) AS INTEGER) IS NOT NULL, false)},
               {'name': 'date', 'ok': coalesce(json_type(rec, '$.date') = 'VARCHAR', false)},
               {'name': 'weekly_sales', 'ok': coalesce(json_type(rec, '$.weekly_sales') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR (json_type(rec, '$.weekly_sales') = 'VARCHAR'
                       AND regexp_full_match(rec->>'$.weekly_sales', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')), false)},
               {'name': 'holiday_flag', 'ok': coalesce(
                   (json_type(rec, '$.holiday_flag') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    AND CAST(rec->>'$.holiday_flag' AS DOUBLE) = floor(CAST(rec->>'$.holiday_flag' AS DOUBLE))
                    OR (json_type(rec, '$.holiday_flag') = 'VARCHAR' AND regexp_full_match(rec->>'$.holiday_flag', '[+-]?[0-9]+')))
                   AND TRY_CAST(TRY_CAST(rec->>'$.holiday_flag' AS DOUBLE) AS INTEGER) IS NOT NULL, false)},
               {'name': 'temperature', 'ok': coalesce(json_type(rec, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR (json_type(rec, '$.temperature') = 'VARCHAR'
                       AND regexp_full_match(rec->>'$.temperature', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')), false)},
               {'name': 'fuel_price', 'ok': coalesce(json_type(rec, '$.fuel_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR (json_type(rec, '$.fuel_price') = 'VARCHAR'
                       AND regexp_full_match(rec->>'$.fuel_price', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')), false)},
               {'name': 'cpi', 'ok': coalesce(json_type(rec, '$.cpi') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR (json_type(rec, '$.cpi') = 'VARCHAR'
                       AND regexp_full_match(rec->>'$.cpi', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')), false)},
               {'name': 'unemployment', 'ok': coalesce(json_type(rec, '$.unemployment') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR (json_type(rec, '$.unemployment') = 'VARCHAR'
                       AND regexp_full_match(rec->>'$.unemployment', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')), false)}
           ] IF NOT f.ok] AS bad
    FROM recs
), problems AS (
    SELECT request_id,
           arg_min('record ' || CAST(i AS VARCHAR) || ': bad '
                   || CASE WHEN is_object THEN array_to_string(bad, ',') ELSE 'not an object' END, i) AS first_problem
    FROM fields
    WHERE NOT is_object OR len(bad) > 0
    GROUP BY request_id
)
SELECT a.request_id,
       reason IS NULL AS accepted,
       a.n_records,
       reason
FROM (
    SELECT a.request_id, a.n_records,
           CASE WHEN a.body IS NULL THEN 'null body'
                WHEN NOT a.parsed THEN 'malformed JSON'
                WHEN a.kind <> 'OBJECT' THEN 'body is not a JSON object'
                WHEN a.n_records IS NULL THEN 'no records array'
                ELSE p.first_problem END AS reason
    FROM arrays a LEFT JOIN problems p USING (request_id)
) a
