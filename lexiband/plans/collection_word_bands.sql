-- Word bands of each collection, all its files' current lines taken as one corpus.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), cf AS (
  SELECT c.collection, w.word, count(*)::BIGINT AS frequency
  FROM (SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]{2,}')) AS word FROM cur) w
  JOIN corpus_files c ON c.file_id = w.file_id
  GROUP BY c.collection, w.word
), ranked AS (
  SELECT collection, word, frequency,
         row_number() OVER (PARTITION BY collection ORDER BY frequency DESC, word)::BIGINT AS rank,
         count(*) OVER (PARTITION BY collection)::BIGINT AS n
  FROM cf
)
SELECT collection, 'popular' AS band, rank, word, frequency FROM ranked WHERE rank BETWEEN 1 AND (n + 19) // 20
UNION ALL
SELECT collection, 'common', rank, word, frequency FROM ranked WHERE rank BETWEEN (19 * n) // 40 AND (21 * n + 39) // 40
UNION ALL
SELECT collection, 'rare', rank, word, frequency FROM ranked WHERE rank BETWEEN (19 * n) // 20 AND n
