-- One row per a-z letter occurrence of the current lines, with its 1-based position.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
)
SELECT file_id, line_no, generate_subscripts(w, 1)::BIGINT AS pos, unnest(w) AS letter
FROM (SELECT file_id, line_no, regexp_extract_all(lt, '[a-z]') AS w FROM cur)
