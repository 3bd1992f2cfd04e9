-- Requests whose last attempt did not succeed, with the attempt to run next.
WITH log AS (SELECT DISTINCT * FROM run_log),
a AS (
  SELECT request_id, attempt, bool_or(status = 'succeeded') AS ok, bool_or(status = 'failed') AS bad,
         max(event_at) AS last_at
  FROM log GROUP BY request_id, attempt
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) = 1
)
SELECT r.request_id, coalesce(a.attempt, 0)::INTEGER AS last_attempt,
       CASE WHEN a.attempt IS NULL THEN NULL WHEN a.bad THEN 'failed' ELSE 'started' END AS last_status,
       a.last_at AS stopped_at, (coalesce(a.attempt, 0) + 1)::INTEGER AS next_attempt
FROM profile_requests r LEFT JOIN a USING (request_id)
WHERE a.ok IS NULL OR NOT a.ok
