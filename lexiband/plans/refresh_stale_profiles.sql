-- Live files with reads newer than their last successful profile, or never profiled.
WITH live AS (SELECT * FROM corpus_files WHERE deleted_at IS NULL),
resolved AS (
  SELECT r.*,
    CASE WHEN r.mode = 'emr' THEN
      (SELECT max_by(f.file_id, (f.registered_at, f.file_id)) FROM live f
        WHERE f.input_dir = r.input_dir AND f.file_name = r.file_name AND f.bucket = r.master)
    ELSE
      (SELECT max_by(f.file_id, (f.registered_at, f.file_id)) FROM live f
        WHERE f.input_dir = r.input_dir AND f.file_name = r.file_name)
    END AS file_id,
    coalesce(popular_bp, 500) AS h, coalesce(common_bp, 500) AS m, coalesce(rare_bp, 500) AS l
  FROM profile_requests r
), checked AS (
  SELECT *, CASE
    WHEN file_name IS NULL THEN 'no_file_name'
    WHEN output_dir IS NULL THEN 'no_output_dir'
    WHEN (mode = 'standalone' AND NOT coalesce(regexp_full_match(master, 'spark://[^/:\s]+:[0-9]+'), false))
      OR (mode = 'emr' AND master = '') THEN 'bad_master'
    WHEN h < 0 OR h > 10000 OR m < 0 OR m > 10000 OR l < 0 OR l > 10000 OR h + m + l > 10000 THEN 'bad_widths'
    WHEN file_id IS NULL THEN 'no_such_file'
  END AS reason
  FROM resolved
), prof AS (
  SELECT c.file_id, max(g.event_at) AS last_profiled_at
  FROM checked c JOIN run_log g ON g.request_id = c.request_id
  WHERE g.status = 'succeeded' AND c.file_id IS NOT NULL
  GROUP BY c.file_id
), rd AS (SELECT file_id, max(read_at) AS last_read_at FROM text_lines GROUP BY file_id)
SELECT f.file_id, p.last_profiled_at, rd.last_read_at
FROM corpus_files f JOIN rd USING (file_id) LEFT JOIN prof p USING (file_id)
WHERE f.deleted_at IS NULL AND (p.last_profiled_at IS NULL OR p.last_profiled_at < rd.last_read_at)
