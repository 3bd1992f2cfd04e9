-- Per word, live file and current line: the places of the word among the line's words.
WITH cur AS (
  SELECT file_id, line_no, lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), split AS (
  SELECT file_id, line_no, regexp_extract_all(lt, '[a-z]{2,}') AS w
  FROM cur JOIN corpus_files USING (file_id) WHERE deleted_at IS NULL AND lt IS NOT NULL
), placed AS (
  SELECT file_id, line_no, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS pos FROM split
)
SELECT word, file_id, line_no, list(pos::BIGINT ORDER BY pos) AS positions FROM placed GROUP BY ALL
