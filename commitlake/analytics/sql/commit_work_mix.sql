SELECT *, ((commit_count * 20000 + sum(commit_count) OVER whole) // (2 * sum(commit_count) OVER whole) * 0.01)
          ::DECIMAL(20, 2) AS percentage
FROM (
    SELECT repo_id, year(committed_at)::INT AS year,
           CASE WHEN regexp_matches(message, '^[A-Za-z]+(\([^()\n]*\))?!?: ')
                THEN lower(regexp_extract(message, '^[A-Za-z]+'))
                WHEN regexp_matches(message, '^[Mm][Ee][Rr][Gg][Ee] ') THEN 'merge'
                ELSE 'other' END AS kind,
           count(*) AS commit_count, count(DISTINCT contributor_id) AS contributor_count
    FROM commits GROUP BY ALL
)
WINDOW whole AS (PARTITION BY repo_id, year)
