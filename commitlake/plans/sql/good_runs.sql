-- The runs that have a good repository record.
SELECT repo_id, run_at FROM ({{repository_clashes}}) WHERE reason IS NULL
