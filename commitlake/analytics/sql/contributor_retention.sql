WITH active AS (FROM ({{dated_commits}}) WHERE contributor_id IS NOT NULL), members AS (
    SELECT contributor_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM active GROUP BY contributor_id
)
SELECT *, ((active_contributors * 20000 + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(20, 2)
    AS retention_percentage
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
           count(DISTINCT contributor_id) AS active_contributors
    FROM active JOIN members USING (contributor_id)
    GROUP BY ALL
)
