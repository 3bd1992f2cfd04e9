-- The popular word band of each calendar month of reading.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), mf AS (
  SELECT month, word, count(*)::BIGINT AS frequency
  FROM (SELECT strftime(read_at, '%Y-%m') AS month, unnest(regexp_extract_all(lt, '[a-z]{2,}')) AS word FROM cur)
  GROUP BY month, word
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY frequency DESC, word)::BIGINT AS rank,
         count(*) OVER (PARTITION BY month) AS n
  FROM mf
)
SELECT month, rank, word, frequency FROM ranked WHERE rank <= (n + 19) // 20
