-- Requests whose eight arguments equal those of at least one other request.
SELECT request_id,
       first_value(request_id) OVER g AS first_request_id,
       count(*) OVER (PARTITION BY mode, master, input_dir, output_dir, file_name, popular_bp, common_bp, rare_bp)::BIGINT AS copies
FROM profile_requests
WINDOW g AS (PARTITION BY mode, master, input_dir, output_dir, file_name, popular_bp, common_bp, rare_bp
             ORDER BY submitted_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY copies >= 2
