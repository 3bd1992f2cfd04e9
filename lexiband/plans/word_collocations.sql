-- Neighbouring word pairs within current lines, with their lift over chance.
WITH cur AS (
  SELECT lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), split AS (
  SELECT regexp_extract_all(lt, '[a-z]{2,}') AS w FROM cur WHERE lt IS NOT NULL
), pairs AS (
  SELECT w[i] AS first_word, w[i + 1] AS second_word FROM (SELECT w, unnest(range(1, len(w))) AS i FROM split)
), counted AS (
  SELECT first_word, second_word, count(*)::BIGINT AS frequency FROM pairs GROUP BY ALL
)
SELECT first_word, second_word, frequency,
       frequency::DOUBLE * sum(frequency) OVER () / (sum(frequency) OVER (PARTITION BY first_word) * sum(frequency) OVER (PARTITION BY second_word)) AS lift
FROM counted
