-- Per registered file with words: totals, hapax words, type-token ratio, hapax share.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), wf AS (
  SELECT file_id, word, count(*)::BIGINT AS frequency
  FROM (SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]{2,}')) AS word FROM cur)
  GROUP BY file_id, word
), rwf AS (SELECT * FROM wf WHERE file_id IN (SELECT file_id FROM corpus_files))
SELECT file_id, sum(frequency)::BIGINT AS total_words, count(*)::BIGINT AS distinct_words,
       count(*) FILTER (WHERE frequency = 1)::BIGINT AS hapax,
       count(*) / sum(frequency) AS type_token_ratio,
       count(*) FILTER (WHERE frequency = 1) / count(*) AS hapax_share
FROM rwf GROUP BY file_id
