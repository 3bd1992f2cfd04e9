-- Manifest rows whose (bucket, input_dir, file_name) is registered more than once.
SELECT file_id, bucket, input_dir, file_name,
       count(*) OVER p::BIGINT AS registrations,
       max_by(file_id, (registered_at, file_id)) OVER p AS keeper
FROM corpus_files
WINDOW p AS (PARTITION BY bucket, input_dir, file_name)
QUALIFY registrations >= 2
