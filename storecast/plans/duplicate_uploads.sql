-- Upload calls repeating an earlier call's body from the same sender.
WITH calls AS (
    SELECT request_id, sender, received_at, body FROM ingest_requests WHERE body IS NOT NULL
), firsts AS (
    SELECT sender, body, arg_min(request_id, (received_at, request_id)) AS first_request_id,
           min(received_at) AS first_received_at
    FROM calls GROUP BY sender, body
)
SELECT c.request_id, c.sender, c.received_at AT TIME ZONE 'UTC' AS received_at, f.first_request_id,
       f.first_received_at AT TIME ZONE 'UTC' AS first_received_at
FROM calls c JOIN firsts f USING (sender, body)
WHERE c.request_id <> f.first_request_id
