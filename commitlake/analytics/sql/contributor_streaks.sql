WITH active AS (SELECT DISTINCT contributor_id, month FROM ({{dated_commits}}) WHERE contributor_id IS NOT NULL),
gaps AS (
    SELECT *, date_diff('month', lag(month) OVER (PARTITION BY contributor_id ORDER BY month), month) - 1 AS pause
    FROM active
), runs AS (
    SELECT contributor_id, began, count(*) AS months, max(pause) AS pause
    FROM (SELECT *, max(if(pause = 0, NULL, month)) OVER (PARTITION BY contributor_id ORDER BY month) AS began FROM gaps)
    GROUP BY ALL
)
SELECT contributor_id, sum(months)::INT AS months_active, count(*)::INT AS streaks, max(months)::INT AS longest_streak,
       first(began ORDER BY months DESC, began) AS longest_start, coalesce(max(pause), 0)::INT AS longest_pause
FROM runs
GROUP BY ALL
