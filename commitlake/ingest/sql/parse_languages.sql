SELECT repo_id, run_at, entry.key AS language, try_cast(entry.value::VARCHAR AS BIGINT) AS bytes
FROM ({{language_records}}), json_each(record) AS entry
WHERE reason IS NULL
