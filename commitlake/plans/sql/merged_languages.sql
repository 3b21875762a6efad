-- `languages` after the rows in `sizes`, without ids.
SELECT DISTINCT ON (repo_id, language) repo_id, language, bytes
FROM (FROM languages UNION ALL BY NAME FROM sizes)
ORDER BY repo_id, language, run_at DESC NULLS LAST
