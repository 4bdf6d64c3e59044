-- Search request validation: default count 3, query required, count 1..10.
SELECT query_id, CAST(coalesce(top_k, 3) AS INTEGER) AS top_k,
       query IS NOT NULL AND coalesce(top_k, 3) BETWEEN 1 AND 10 AS accepted
FROM search_requests
