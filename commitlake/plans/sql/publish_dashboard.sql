SELECT 'leaderboard' AS section, rank AS position, login AS label, total_commits::VARCHAR AS value,
       commit_percentage AS share, first_commit AS first_date, latest_commit AS latest_date
FROM ({{contributor_leaderboard}})
UNION ALL BY NAME
SELECT 'cards' AS section, unnest([1, 2, 3, 4, 5, 6]) AS position,
       unnest(['total_commits', 'total_contributors', 'stars', 'forks', 'open_issues', 'lang_count']) AS label,
       unnest([total_commits, total_contributors, stars, forks, open_issues, lang_count::VARCHAR]) AS value
FROM ({{summary_cards}})
UNION ALL BY NAME
SELECT 'months' AS section, position, month AS label, commit_count::VARCHAR AS value
FROM ({{recent_monthly_commits}})
UNION ALL BY NAME
SELECT 'languages' AS section, position, language AS label, percentage AS share FROM ({{language_shares}})
