-- Per re-read line: first and current read ids, word occurrences added and removed, changed text.
WITH t AS (SELECT DISTINCT * FROM text_lines),
v AS (
  SELECT file_id, line_no, f.line_id AS first_line_id, f.text AS first_text,
         c.line_id AS current_line_id, c.text AS cur_text
  FROM (
    SELECT file_id, line_no,
           arg_min({'line_id': line_id, 'text': text}, (read_at, line_id)) AS f,
           arg_max({'line_id': line_id, 'text': text}, (read_at, line_id)) AS c
    FROM t GROUP BY file_id, line_no HAVING count(DISTINCT line_id) >= 2
  )
), w AS (
  SELECT file_id, line_no, word, sum(side) FILTER (WHERE side = 1) AS c, -sum(side) FILTER (WHERE side = -1) AS f
  FROM (
    SELECT file_id, line_no, 1 AS side, unnest(regexp_extract_all(lower(replace(cur_text, 'İ', 'i' || chr(775))), '[a-z]{2,}')) AS word FROM v
    UNION ALL
    SELECT file_id, line_no, -1 AS side, unnest(regexp_extract_all(lower(replace(first_text, 'İ', 'i' || chr(775))), '[a-z]{2,}')) AS word FROM v
  ) GROUP BY ALL
), d AS (
  SELECT file_id, line_no, sum(greatest(coalesce(c, 0) - coalesce(f, 0), 0)) AS added,
         sum(greatest(coalesce(f, 0) - coalesce(c, 0), 0)) AS removed
  FROM w GROUP BY ALL
)
SELECT v.file_id, v.line_no, v.first_line_id, v.current_line_id,
       coalesce(d.added, 0)::BIGINT AS added, coalesce(d.removed, 0)::BIGINT AS removed,
       first_text IS DISTINCT FROM cur_text AS changed
FROM v LEFT JOIN d USING (file_id, line_no)
