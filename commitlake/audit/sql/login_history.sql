WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_at, repo_id, page, pos) AS place,
           row_number() OVER (PARTITION BY id, login ORDER BY run_at, repo_id, page, pos) AS place_in_login
    FROM ({{parse_contributors}})
)
SELECT id AS contributor_id, (row_number() OVER history)::INT AS version, login, min(run_at) AS first_seen,
       max(run_at) AS last_seen, count(*) AS sightings, lead(login) OVER history IS NULL AS is_current
FROM islands
GROUP BY id, login, place - place_in_login
WINDOW history AS (PARTITION BY id ORDER BY min(place))
