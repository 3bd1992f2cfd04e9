-- Failed attempts counted by the trimmed first line of their message.
SELECT regexp_replace(split_part(message, chr(10), 1), '^\s+|\s+$', '', 'g') AS reason,
       count(*)::BIGINT AS failures, count(DISTINCT request_id)::BIGINT AS requests
FROM (SELECT DISTINCT * FROM run_log) WHERE status = 'failed'
GROUP BY 1
