SELECT contributor_id, count(*) AS total FROM commits GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
