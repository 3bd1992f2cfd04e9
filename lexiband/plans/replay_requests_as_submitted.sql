-- Totals of each valid request's file, from the lines that had been read when it was submitted.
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
), valid AS (
  SELECT request_id, file_id, submitted_at FROM resolved
  WHERE file_name IS NOT NULL AND output_dir IS NOT NULL AND file_id IS NOT NULL
    AND NOT (mode = 'standalone' AND NOT coalesce(regexp_full_match(master, 'spark://[^/:\s]+:[0-9]+'), false))
    AND NOT (mode = 'emr' AND master = '')
    AND h BETWEEN 0 AND 10000 AND m BETWEEN 0 AND 10000 AND l BETWEEN 0 AND 10000 AND h + m + l <= 10000
), seen AS (
  SELECT request_id, lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM valid JOIN (SELECT DISTINCT * FROM text_lines) USING (file_id)
  WHERE read_at <= submitted_at
  QUALIFY row_number() OVER (PARTITION BY request_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), w AS (
  SELECT request_id, count(*) AS total_words, count(DISTINCT word) AS distinct_words
  FROM (SELECT request_id, unnest(regexp_extract_all(lt, '[a-z]{2,}')) AS word FROM seen) GROUP BY request_id
), l AS (
  SELECT request_id, count(DISTINCT letter) AS distinct_letters
  FROM (SELECT request_id, unnest(regexp_extract_all(lt, '[a-z]')) AS letter FROM seen) GROUP BY request_id
)
SELECT request_id, file_id, coalesce(total_words, 0)::BIGINT AS total_words,
       coalesce(distinct_words, 0)::BIGINT AS distinct_words, coalesce(distinct_letters, 0)::BIGINT AS distinct_letters
FROM valid LEFT JOIN w USING (request_id) LEFT JOIN l USING (request_id)
