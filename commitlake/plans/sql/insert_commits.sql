WITH valid AS (SELECT feed_id, sha, min(feed_id) OVER (PARTITION BY sha) AS first_id FROM ({{valid_feed_rows}}))
SELECT f.feed_id, f.sha,
       CASE WHEN v.feed_id IS NULL THEN 'rejected'
            WHEN f.sha IN (SELECT sha FROM commits) THEN 'stored'
            WHEN first_id < f.feed_id THEN 'duplicate'
            ELSE 'inserted' END AS outcome,
       k.repo_id AS kept_repo_id, k.contributor_id AS kept_contributor_id
FROM (SELECT DISTINCT feed_id, sha FROM commit_feed) f
LEFT JOIN valid v ON v.feed_id = f.feed_id
LEFT JOIN (FROM commits UNION ALL FROM ({{feed_commits}})) k ON k.sha = v.sha
