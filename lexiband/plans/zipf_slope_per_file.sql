-- Least-squares fit of ln(frequency) on ln(rank) over each registered file's word ranking.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), wf AS (
  SELECT file_id, word, count(*)::BIGINT AS frequency
  FROM (SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]{2,}')) AS word FROM cur)
  WHERE file_id IN (SELECT file_id FROM corpus_files)
  GROUP BY file_id, word
), ranked AS (
  SELECT file_id, ln(row_number() OVER (PARTITION BY file_id ORDER BY frequency DESC, word)) AS x, ln(frequency) AS y
  FROM wf
)
SELECT file_id, count(*)::BIGINT AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM ranked GROUP BY file_id HAVING count(*) >= 2
