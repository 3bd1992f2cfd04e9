-- Per request: attempts, failed attempts, final state, event span and successful run time.
WITH log AS (SELECT DISTINCT * FROM run_log),
a AS (
  SELECT request_id, attempt,
         bool_or(status = 'succeeded') AS ok, bool_or(status = 'failed') AS bad,
         min(event_at) FILTER (WHERE status = 'succeeded') AS done_at
  FROM log GROUP BY request_id, attempt
), last AS (
  SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) = 1
), started AS (
  SELECT l.request_id, max(g.event_at) AS started_at
  FROM last l JOIN log g ON g.request_id = l.request_id AND g.attempt = l.attempt
  WHERE g.status = 'started' AND g.event_at <= l.done_at
  GROUP BY l.request_id
)
SELECT s.request_id, s.attempts, s.failures,
       CASE WHEN l.ok THEN 'succeeded' WHEN l.bad THEN 'failed' ELSE 'started' END AS final_status,
       s.first_event_at, s.last_event_at,
       (epoch_us(l.done_at) - epoch_us(st.started_at)) / 1e6 AS run_seconds
FROM (
  SELECT request_id, count(DISTINCT attempt)::BIGINT AS attempts,
         count(DISTINCT attempt) FILTER (WHERE status = 'failed')::BIGINT AS failures,
         min(event_at) AS first_event_at, max(event_at) AS last_event_at
  FROM log GROUP BY request_id
) s
JOIN last l USING (request_id)
LEFT JOIN started st USING (request_id)
