-- Per registered file: current lines that are null, letterless, letters only, or with words.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), c AS (
  SELECT file_id, count(*) AS lines,
         count(*) FILTER (WHERE text IS NULL) AS null_lines,
         count(*) FILTER (WHERE text IS NOT NULL AND NOT regexp_matches(lt, '[a-z]')) AS no_letter_lines,
         count(*) FILTER (WHERE regexp_matches(lt, '[a-z]') AND NOT regexp_matches(lt, '[a-z]{2}')) AS letters_only_lines,
         count(*) FILTER (WHERE regexp_matches(lt, '[a-z]{2}')) AS word_lines
  FROM cur GROUP BY file_id
)
SELECT f.file_id, coalesce(lines, 0)::BIGINT AS lines, coalesce(null_lines, 0)::BIGINT AS null_lines,
       coalesce(no_letter_lines, 0)::BIGINT AS no_letter_lines,
       coalesce(letters_only_lines, 0)::BIGINT AS letters_only_lines, coalesce(word_lines, 0)::BIGINT AS word_lines
FROM corpus_files f LEFT JOIN c USING (file_id)
