-- The commit statistics of each stored contributor who has any.
SELECT login, profile_url, count(*) AS total_commits, min(committed_at) AS first_commit,
       max(committed_at) AS latest_commit,
       count(DISTINCT strftime(timezone('UTC', committed_at), '%Y-%m')) AS months_active
FROM commits JOIN contributors ON id = contributor_id
GROUP BY ALL
