-- The bodies of `responses` that are complete JSON objects.
SELECT DISTINCT repo_id, run_at, 1 AS page, 0 AS pos, body::JSON AS record
FROM responses
WHERE CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' END
