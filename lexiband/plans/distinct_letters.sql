-- Number of distinct a-z letters over all current lines.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), letters AS (
  SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]')) AS letter FROM cur
)
SELECT count(DISTINCT letter)::BIGINT AS distinct_letters FROM letters
