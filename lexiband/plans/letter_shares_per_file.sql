-- Per registered file with letters: all 26 letters with counts and shares.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), lf AS (
  SELECT file_id, letter, count(*)::BIGINT AS frequency
  FROM (SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]')) AS letter FROM cur)
  GROUP BY file_id, letter
), tot AS (
  SELECT file_id, sum(frequency)::BIGINT AS letters FROM lf
  WHERE file_id IN (SELECT file_id FROM corpus_files) GROUP BY file_id
), alphabet AS (SELECT chr((97 + i)::INTEGER) AS letter FROM range(26) t(i))
SELECT t.file_id, a.letter, coalesce(lf.frequency, 0)::BIGINT AS count, t.letters,
       coalesce(lf.frequency, 0) / t.letters AS share
FROM tot t CROSS JOIN alphabet a LEFT JOIN lf ON lf.file_id = t.file_id AND lf.letter = a.letter
