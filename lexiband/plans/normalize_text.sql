-- Current line of every (file_id, line_no), cleaned to a-z words and single spaces.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
)
SELECT file_id, line_no, trim(regexp_replace(lt, '[^a-z]+', ' ', 'g'), ' ') AS clean_text
FROM cur
