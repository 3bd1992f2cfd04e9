-- Words first seen in each month and the running vocabulary size.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), occ AS (
  SELECT read_at, unnest(regexp_extract_all(lt, '[a-z]{2,}')) AS word FROM cur
), firsts AS (SELECT word, strftime(min(read_at), '%Y-%m') AS month FROM occ GROUP BY word),
months AS (SELECT DISTINCT strftime(read_at, '%Y-%m') AS month FROM occ),
counted AS (
  SELECT m.month, count(f.word)::BIGINT AS new_words
  FROM months m LEFT JOIN firsts f USING (month) GROUP BY m.month
)
SELECT month, new_words, (sum(new_words) OVER (ORDER BY month))::BIGINT AS vocabulary FROM counted
