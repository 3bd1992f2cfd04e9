-- Withdrawn files and the name of the report to remove for each.
SELECT file_id, 'output-' || file_name AS report_name, deleted_at FROM corpus_files WHERE deleted_at IS NOT NULL
