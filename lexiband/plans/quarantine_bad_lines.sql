-- Line reads of unknown or withdrawn files, or with null text, with the first failing check.
SELECT DISTINCT t.line_id, t.file_id,
  CASE WHEN f.file_id IS NULL THEN 'unknown_file'
       WHEN f.deleted_at IS NOT NULL THEN 'withdrawn_file'
       ELSE 'null_text' END AS reason
FROM text_lines t LEFT JOIN corpus_files f ON f.file_id = t.file_id
WHERE f.file_id IS NULL OR f.deleted_at IS NOT NULL OR t.text IS NULL
