-- The ten most frequent words of each registered file.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), wf AS (
  SELECT file_id, word, count(*)::BIGINT AS frequency
  FROM (SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]{2,}')) AS word FROM cur)
  GROUP BY file_id, word
), lf AS (
  SELECT file_id, letter, count(*)::BIGINT AS frequency
  FROM (SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]')) AS letter FROM cur)
  GROUP BY file_id, letter
)
SELECT file_id, rank, word, frequency FROM (
  SELECT file_id, word, frequency,
         row_number() OVER (PARTITION BY file_id ORDER BY frequency DESC, word)::BIGINT AS rank
  FROM wf WHERE file_id IN (SELECT file_id FROM corpus_files)
) WHERE rank <= 10
