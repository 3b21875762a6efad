WITH versions AS (
    SELECT *, NULL::TIMESTAMPTZ AS run_at FROM repositories
    UNION ALL BY NAME
    SELECT *, run_at AS last_synced_at FROM ({{repository_clashes}}) WHERE reason IS NULL
)
SELECT id, a.name, a.full_name, a.description, a.url, z.stars, z.forks, z.open_issues,
       a.default_branch, a.created_at, z.updated_at, z.last_synced_at
FROM (SELECT DISTINCT ON (id) * FROM versions ORDER BY id, run_at NULLS FIRST) a
JOIN (SELECT DISTINCT ON (id) * FROM versions ORDER BY id, run_at DESC NULLS LAST) z USING (id)
