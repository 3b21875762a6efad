WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY run_at)
            - row_number() OVER (PARTITION BY repo_id, stars, forks, open_issues ORDER BY run_at) AS island
    FROM ({{parse_repositories}})
)
SELECT repo_id, min(run_at) AS valid_from, lead(min(run_at)) OVER history AS valid_to, stars, forks, open_issues,
       count(*) AS runs, stars::BIGINT - lag(stars) OVER history AS star_change
FROM islands
GROUP BY repo_id, stars, forks, open_issues, island
WINDOW history AS (PARTITION BY repo_id ORDER BY min(run_at))
