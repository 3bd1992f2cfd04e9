-- Per word: the files whose popular band holds it, and its best rank there.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), wf AS (
  SELECT file_id, word, count(*)::BIGINT AS frequency
  FROM (SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]{2,}')) AS word FROM cur)
  GROUP BY file_id, word
), rwf AS (SELECT * FROM wf WHERE file_id IN (SELECT file_id FROM corpus_files)), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY frequency DESC, word) AS rank,
         count(*) OVER (PARTITION BY file_id) AS n
  FROM rwf
)
SELECT word, count(*)::BIGINT AS files, min(rank)::BIGINT AS best_rank
FROM ranked WHERE rank <= (n + 19) // 20 GROUP BY word
