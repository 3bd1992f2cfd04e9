-- Ranked words with rank floor(0.475 N)..ceil(0.525 N).
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), words AS (
  SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]{2,}')) AS word FROM cur
), freq AS (
  SELECT word, count(*)::BIGINT AS frequency FROM words GROUP BY word
), ranked AS (
  SELECT row_number() OVER (ORDER BY frequency DESC, word)::BIGINT AS rank, word, frequency,
         count(*) OVER ()::BIGINT AS n
  FROM freq
)
SELECT rank, word, frequency FROM ranked WHERE rank BETWEEN (19 * n) // 40 AND (21 * n + 39) // 40
