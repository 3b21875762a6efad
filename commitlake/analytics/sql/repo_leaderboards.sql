SELECT repo_id, rank, login, total_commits,
       ((total_commits * 20000 + whole) // (2 * whole) * 0.01)::DECIMAL(20, 2) || '%' AS share,
       coalesce(strftime(timezone('UTC', earliest), '%Y-%m-%d'), '—') AS first_commit,
       coalesce(strftime(timezone('UTC', latest), '%Y-%m-%d'), '—') AS latest_commit
FROM (
    SELECT repo_id, login, count(*) AS total_commits, min(committed_at) AS earliest, max(committed_at) AS latest,
           sum(count(*)) OVER (PARTITION BY repo_id) AS whole,
           (row_number() OVER (PARTITION BY repo_id ORDER BY count(*) DESC, login))::INT AS rank
    FROM commits JOIN contributors ON id = contributor_id
    GROUP BY repo_id, login
)
WHERE rank <= 15
