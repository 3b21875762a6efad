-- `contributors` after the records in `accounts`.
WITH versions AS (
    FROM contributors UNION ALL BY NAME SELECT * FROM ({{login_clashes}}) WHERE reason IS NULL
)
SELECT id, z.login, z.avatar_url, z.profile_url, a.type
FROM (SELECT DISTINCT ON (id) * FROM versions ORDER BY id, run_at NULLS FIRST, repo_id, page, pos) a
JOIN (SELECT DISTINCT ON (id) * FROM versions ORDER BY id, run_at DESC NULLS LAST, repo_id DESC, page DESC, pos DESC) z
USING (id)
