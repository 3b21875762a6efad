WITH stamps AS (
    SELECT CASE WHEN contributor_id IS NULL THEN 'unattributed' WHEN type = 'Bot' THEN 'bot' ELSE 'person' END
               AS author_kind,
           isodow(clock) AS weekday, hour(clock) AS hour, sha
    FROM ({{dated_commits}}) LEFT JOIN contributors ON id = contributor_id
), grid AS (
    SELECT unnest(['person', 'bot', 'unattributed']) AS author_kind, cell // 24 + 1 AS weekday, cell % 24 AS hour
    FROM range(168) AS week (cell)
)
SELECT author_kind, weekday::INT AS weekday, hour::INT AS hour, commit_count,
       ((commit_count * 20000 + whole) // nullif(2 * whole, 0) * 0.01)::DECIMAL(20, 2) AS percentage
FROM (
    SELECT author_kind, weekday, hour, count(sha) AS commit_count,
           sum(count(sha)) OVER (PARTITION BY author_kind) AS whole
    FROM grid LEFT JOIN stamps USING (author_kind, weekday, hour)
    GROUP BY author_kind, weekday, hour
)
