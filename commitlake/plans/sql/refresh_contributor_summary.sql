SELECT contributor_id, login, nullif(count(*) FILTER (NOT added), 0)::INT AS previous_total,
       count(*)::INT AS total_commits
FROM (SELECT *, false AS added FROM commits UNION ALL SELECT *, true FROM ({{feed_commits}}))
JOIN contributors ON id = contributor_id
GROUP BY ALL
HAVING bool_or(added)
