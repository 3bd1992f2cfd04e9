-- Words of more than 20 letters with their length, occurrences and files.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), wf AS (
  SELECT file_id, word, count(*)::BIGINT AS frequency
  FROM (SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]{2,}')) AS word FROM cur)
  GROUP BY file_id, word
)
SELECT word, length(word)::BIGINT AS length, sum(frequency)::BIGINT AS frequency, count(*)::BIGINT AS files
FROM wf WHERE length(word) > 20 GROUP BY word
