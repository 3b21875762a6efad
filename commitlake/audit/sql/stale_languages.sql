WITH latest AS (
    SELECT DISTINCT ON (repo_id) * FROM ({{language_records}}) WHERE reason IS NULL ORDER BY repo_id, run_at DESC
)
SELECT repo_id, language, bytes, run_at AS checked_at
FROM languages JOIN latest USING (repo_id)
WHERE NOT list_contains(json_keys(record), language)
