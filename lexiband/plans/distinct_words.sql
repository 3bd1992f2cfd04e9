-- Exact number of distinct words over all current lines.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), words AS (
  SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]{2,}')) AS word FROM cur
)
SELECT count(DISTINCT word)::BIGINT AS distinct_words FROM words
