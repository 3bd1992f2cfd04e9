-- Every registered file's letters ranked by frequency, ties by letter.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), lf AS (
  SELECT file_id, letter, count(*)::BIGINT AS frequency
  FROM (SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]')) AS letter FROM cur)
  WHERE file_id IN (SELECT file_id FROM corpus_files)
  GROUP BY file_id, letter
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY frequency DESC, letter)::BIGINT AS rank, letter, frequency
FROM lf
