-- Latest read of every (file_id, line_no) and its number of distinct reads.
SELECT file_id, line_no, line_id, text, read_at, versions FROM (
  SELECT *, count(DISTINCT line_id) OVER (PARTITION BY file_id, line_no)::BIGINT AS versions
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
)
