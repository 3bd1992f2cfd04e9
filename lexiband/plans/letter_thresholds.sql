-- The four band cut-offs for the number of distinct letters.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), letters AS (
  SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]')) AS letter FROM cur
), n AS (SELECT count(DISTINCT letter)::BIGINT AS n FROM letters)
SELECT n, ((n + 19) // 20)::BIGINT AS popular_max, ((19 * n) // 40)::BIGINT AS common_min,
       ((21 * n + 39) // 40)::BIGINT AS common_max, ((19 * n) // 20)::BIGINT AS rare_min
FROM n
