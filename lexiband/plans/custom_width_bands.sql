-- Band rows of each valid request's file, cut with the request's own widths.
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
), cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), wf AS (
  SELECT file_id, 'word' AS kind, item, count(*)::BIGINT AS frequency
  FROM (SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]{2,}')) AS item FROM cur) GROUP BY ALL
  UNION ALL
  SELECT file_id, 'letter' AS kind, item, count(*)::BIGINT AS frequency
  FROM (SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]')) AS item FROM cur) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, kind ORDER BY frequency DESC, item)::BIGINT AS rank,
         count(*) OVER (PARTITION BY file_id, kind)::BIGINT AS n
  FROM wf
), cut AS (
  SELECT c.request_id, r.kind, r.rank, r.item, r.frequency, r.n,
         (r.n * c.h + 9999) // 10000 AS pmax,
         (r.n * (2 * c.h + (10000 - c.h - c.m - c.l))) // 20000 AS cmin,
         (r.n * (20000 - 2 * c.l - (10000 - c.h - c.m - c.l)) + 19999) // 20000 AS cmax,
         (r.n * (10000 - c.l)) // 10000 AS rmin
  FROM checked c JOIN ranked r ON r.file_id = c.file_id
  WHERE c.reason IS NULL
)
SELECT request_id, kind, 'popular' AS band, rank, item, frequency FROM cut WHERE rank BETWEEN 1 AND pmax
UNION ALL
SELECT request_id, kind, 'common', rank, item, frequency FROM cut WHERE rank BETWEEN cmin AND cmax
UNION ALL
SELECT request_id, kind, 'rare', rank, item, frequency FROM cut WHERE rank BETWEEN rmin AND n
