SELECT full_name, description, stars, forks, open_issues, default_branch, totals.*, last_synced_at
FROM repositories, LATERAL (
    SELECT count(*) AS total_commits, count(DISTINCT contributor_id) AS total_contributors,
           min(committed_at) AS first_commit_date, max(committed_at) AS latest_commit_date
    FROM commits WHERE repo_id = id
) AS totals
