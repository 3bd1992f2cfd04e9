-- Ranked letters with rank floor(0.475 N)..ceil(0.525 N).
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), letters AS (
  SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]')) AS letter FROM cur
), freq AS (
  SELECT letter, count(*)::BIGINT AS frequency FROM letters GROUP BY letter
), ranked AS (
  SELECT row_number() OVER (ORDER BY frequency DESC, letter)::BIGINT AS rank, letter, frequency,
         count(*) OVER ()::BIGINT AS n
  FROM freq
)
SELECT rank, letter, frequency FROM ranked WHERE rank BETWEEN (19 * n) // 40 AND (21 * n + 39) // 40
