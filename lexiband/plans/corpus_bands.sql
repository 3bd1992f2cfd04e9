-- Every band membership of every registered file's word and letter rankings.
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
), ranked AS (
  SELECT file_id, 'word' AS kind, word AS item, frequency,
         row_number() OVER (PARTITION BY file_id ORDER BY frequency DESC, word)::BIGINT AS rank,
         count(*) OVER (PARTITION BY file_id)::BIGINT AS n
  FROM wf WHERE file_id IN (SELECT file_id FROM corpus_files)
  UNION ALL
  SELECT file_id, 'letter' AS kind, letter AS item, frequency,
         row_number() OVER (PARTITION BY file_id ORDER BY frequency DESC, letter)::BIGINT AS rank,
         count(*) OVER (PARTITION BY file_id)::BIGINT AS n
  FROM lf WHERE file_id IN (SELECT file_id FROM corpus_files)
)
SELECT file_id, kind, 'popular' AS band, rank, item, frequency FROM ranked WHERE rank BETWEEN 1 AND (n + 19) // 20
UNION ALL
SELECT file_id, kind, 'common', rank, item, frequency FROM ranked WHERE rank BETWEEN (19 * n) // 40 AND (21 * n + 39) // 40
UNION ALL
SELECT file_id, kind, 'rare', rank, item, frequency FROM ranked WHERE rank BETWEEN (19 * n) // 20 AND n
