SELECT repo_id, run_at, page, pos, sha, r.login, c.id AS contributor_id
FROM ({{parse_commits}}) r LEFT JOIN contributors c ON c.login = nullif(r.login, '')
