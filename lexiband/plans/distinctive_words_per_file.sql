-- The five words of each registered file with the highest tf-idf score.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), wf AS (
  SELECT file_id, word, count(*)::BIGINT AS frequency
  FROM (SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]{2,}')) AS word FROM cur)
  GROUP BY file_id, word
), rwf AS (SELECT * FROM wf WHERE file_id IN (SELECT file_id FROM corpus_files)), tot AS (SELECT file_id, sum(frequency) AS total FROM rwf GROUP BY file_id),
df AS (SELECT word, count(*) AS df FROM rwf GROUP BY word),
sc AS (
  SELECT r.file_id, r.word, (r.frequency / t.total) * ln((SELECT count(*) FROM tot) / d.df) AS score
  FROM rwf r JOIN tot t USING (file_id) JOIN df d USING (word)
)
SELECT file_id, rank, word, score FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY score DESC, word)::BIGINT AS rank FROM sc WHERE score > 0
) WHERE rank <= 5
