-- Letter frequencies and shares per language label of the registered files.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), lf AS (
  SELECT file_id, letter, count(*)::BIGINT AS frequency
  FROM (SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]')) AS letter FROM cur)
  GROUP BY file_id, letter
), g AS (
  SELECT f.lang, lf.letter, sum(lf.frequency)::BIGINT AS frequency
  FROM lf JOIN corpus_files f USING (file_id) GROUP BY f.lang, lf.letter
)
SELECT lang, letter, frequency, frequency / sum(frequency) OVER (PARTITION BY lang) AS share FROM g
