SELECT id, count(sha) AS new_commits, coalesce(max(inserted_at), r.last_synced_at) AS last_synced_at
FROM repositories r LEFT JOIN ({{feed_commits}}) ON repo_id = id
GROUP BY id, r.last_synced_at
