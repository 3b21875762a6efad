-- What the commit records in `offered` add to `commits`, attributed to the logins in `authors`.
SELECT sha, repo_id, a.id AS contributor_id, author_name, author_email, message, committed_at, run_at AS inserted_at
FROM offered o LEFT JOIN authors a ON a.login = nullif(o.login, '')
WHERE reason IS NULL AND sha NOT IN (SELECT sha FROM commits)
QUALIFY row_number() OVER (PARTITION BY sha ORDER BY run_at, repo_id, page, pos) = 1
