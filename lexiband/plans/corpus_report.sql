-- Every registered file's plain-text profile report, one row per numbered line.
WITH cur AS (
  SELECT file_id, line_no, line_id, text, read_at,
         lower(replace(text, 'İ', 'i' || chr(775))) AS lt
  FROM (SELECT DISTINCT * FROM text_lines)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY read_at DESC, line_id DESC) = 1
), freq AS (
  SELECT file_id, 'word' AS kind, item, count(*)::BIGINT AS frequency
  FROM (SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]{2,}')) AS item FROM cur) GROUP BY ALL
  UNION ALL
  SELECT file_id, 'letter' AS kind, item, count(*)::BIGINT AS frequency
  FROM (SELECT file_id, unnest(regexp_extract_all(lt, '[a-z]')) AS item FROM cur) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, kind ORDER BY frequency DESC, item)::BIGINT AS rank
  FROM freq WHERE file_id IN (SELECT file_id FROM corpus_files)
), s AS (
  SELECT c.file_id, c.file_name,
         coalesce((SELECT sum(frequency) FROM ranked r WHERE r.file_id = c.file_id AND r.kind = 'word'), 0)::BIGINT AS tw,
         (SELECT count(*) FROM ranked r WHERE r.file_id = c.file_id AND r.kind = 'word')::BIGINT AS nw,
         (SELECT count(*) FROM ranked r WHERE r.file_id = c.file_id AND r.kind = 'letter')::BIGINT AS nl
  FROM corpus_files c
), bounds AS (
  SELECT file_id, file_name, tw, nw, nl, kind, band, t, title, n, lo, hi,
         greatest(least(hi, n) - greatest(lo, 1) + 1, 0) AS size
  FROM (
    SELECT s.*, k.kind, b.band, b.t, b.title_word AS title, CASE WHEN k.kind = 'word' THEN nw ELSE nl END AS n
    FROM s,
         (VALUES ('word'), ('letter')) k(kind),
         (VALUES ('popular', 0, 'Popular'), ('common', 1, 'Common'), ('rare', 2, 'Rare')) b(band, t, title_word)
  ) x,
  LATERAL (SELECT
     CASE band WHEN 'popular' THEN 1 WHEN 'common' THEN (19 * n) // 40 ELSE (19 * n) // 20 END AS lo,
     CASE band WHEN 'popular' THEN (n + 19) // 20 WHEN 'common' THEN (21 * n + 39) // 40 ELSE n END AS hi)
), totals AS (
  SELECT file_id, sum(size) FILTER (WHERE kind = 'word') AS w, sum(size) FILTER (WHERE kind = 'letter') AS l
  FROM bounds GROUP BY file_id
), layout AS (
  SELECT b.*, tt.w, tt.l,
         CASE WHEN kind = 'word' THEN 12 ELSE 38 + tt.w END + 6 * t
           + coalesce(sum(size) OVER (PARTITION BY b.file_id, kind ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start,
         title || CASE WHEN kind = 'word' THEN ' Words' ELSE ' Letters' END AS heading
  FROM bounds b JOIN totals tt USING (file_id)
), banded AS (
  SELECT l.file_id, l.kind, l.band, r.rank, r.item, r.frequency, l.start, greatest(l.lo, 1) AS first_rank
  FROM layout l JOIN ranked r ON r.file_id = l.file_id AND r.kind = l.kind AND r.rank BETWEEN l.lo AND l.hi
), widest AS (
  SELECT file_id, kind, band, max(length(rank::VARCHAR)) AS r, max(length(item)) AS i, max(length(frequency::VARCHAR)) AS f
  FROM banded GROUP BY file_id, kind, band
), widths AS (
  SELECT l.*,
         greatest(4, coalesce(x.r, 0))::INTEGER AS rw,
         greatest(CASE WHEN l.kind = 'word' THEN 4 ELSE 6 END, coalesce(x.i, 0))::INTEGER AS iw,
         greatest(9, coalesce(x.f, 0))::INTEGER AS fw
  FROM layout l LEFT JOIN widest x ON x.file_id = l.file_id AND x.kind = l.kind AND x.band = l.band
), lines AS (
  SELECT file_id, 1 AS line_no, repeat('-', 93) AS line FROM s
  UNION ALL SELECT file_id, 2, 'Output for file: ' || coalesce(file_name, '') FROM s
  UNION ALL SELECT file_id, 3, repeat('-', 93) FROM s
  UNION ALL SELECT file_id, 4, 'Total number of words: ' || tw FROM s
  UNION ALL SELECT file_id, 5, 'Total number of distinct words: ' || nw FROM s
  UNION ALL SELECT file_id, 6, 'Popular words threshold: ' || ((nw + 19) // 20) FROM s
  UNION ALL SELECT file_id, 7, 'Common words left threshold: ' || ((19 * nw) // 40) FROM s
  UNION ALL SELECT file_id, 8, 'Common words right threshold: ' || ((21 * nw + 39) // 40) FROM s
  UNION ALL SELECT file_id, 9, 'Rare words threshold: ' || ((19 * nw) // 20) FROM s
  UNION ALL SELECT file_id, 10, repeat('-', 93) FROM s
  UNION ALL SELECT file_id, 11, '' FROM s
  UNION ALL SELECT s.file_id, 30 + w, repeat('-', 93) FROM s JOIN totals USING (file_id)
  UNION ALL SELECT s.file_id, 31 + w, 'Total number of distinct letters: ' || nl FROM s JOIN totals USING (file_id)
  UNION ALL SELECT s.file_id, 32 + w, 'Popular letters threshold: ' || ((nl + 19) // 20) FROM s JOIN totals USING (file_id)
  UNION ALL SELECT s.file_id, 33 + w, 'Common letters left threshold: ' || ((19 * nl) // 40) FROM s JOIN totals USING (file_id)
  UNION ALL SELECT s.file_id, 34 + w, 'Common letters right threshold: ' || ((21 * nl + 39) // 40) FROM s JOIN totals USING (file_id)
  UNION ALL SELECT s.file_id, 35 + w, 'Rare letters threshold: ' || ((19 * nl) // 20) FROM s JOIN totals USING (file_id)
  UNION ALL SELECT s.file_id, 36 + w, repeat('-', 93) FROM s JOIN totals USING (file_id)
  UNION ALL SELECT s.file_id, 37 + w, '' FROM s JOIN totals USING (file_id)
  UNION ALL SELECT s.file_id, 56 + w + l, repeat('-', 93) FROM s JOIN totals USING (file_id)
  UNION ALL SELECT file_id, start, heading FROM widths
  UNION ALL SELECT file_id, start + 1, '+' || repeat('-', rw) || '+' || repeat('-', iw) || '+' || repeat('-', fw) || '+' FROM widths
  UNION ALL SELECT file_id, start + 2, '|' || lpad('Rank', rw, ' ') || '|' || lpad(CASE WHEN kind = 'word' THEN 'Word' ELSE 'Letter' END, iw, ' ') || '|' || lpad('Frequency', fw, ' ') || '|' FROM widths
  UNION ALL SELECT file_id, start + 3, '+' || repeat('-', rw) || '+' || repeat('-', iw) || '+' || repeat('-', fw) || '+' FROM widths
  UNION ALL SELECT file_id, start + 4 + size, '+' || repeat('-', rw) || '+' || repeat('-', iw) || '+' || repeat('-', fw) || '+' FROM widths
  UNION ALL SELECT file_id, start + 5 + size, '' FROM widths
  UNION ALL SELECT b.file_id, b.start + 4 + b.rank - b.first_rank,
         '|' || lpad(b.rank::VARCHAR, w.rw, ' ') || '|' || lpad(b.item, w.iw, ' ') || '|' || lpad(b.frequency::VARCHAR, w.fw, ' ') || '|'
  FROM banded b JOIN widths w ON w.file_id = b.file_id AND w.kind = b.kind AND w.band = b.band
)
SELECT file_id, line_no::BIGINT AS line_no, line FROM lines
