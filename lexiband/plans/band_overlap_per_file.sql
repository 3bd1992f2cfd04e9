-- Words that stand in at least two of their file's word bands.
WITH cur AS (
  SELECT file_id, lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), wf AS (
  SELECT file_id, word, count(*)::BIGINT AS frequency
  FROM (SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]{2,}')) AS word FROM cur JOIN corpus_files USING (file_id)) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY frequency DESC, word)::BIGINT AS rank, count(*) OVER (PARTITION BY file_id)::BIGINT AS n
  FROM wf
), flagged AS (
  SELECT file_id, n AS distinct_words, rank, word, frequency, rank <= (n + 19) // 20 AS popular,
         rank BETWEEN (19 * n) // 40 AND (21 * n + 39) // 40 AS common, rank >= (19 * n) // 20 AS rare
  FROM ranked
)
SELECT * FROM flagged WHERE popular::INTEGER + common::INTEGER + rare::INTEGER >= 2
