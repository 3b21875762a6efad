WITH ledger AS (
    (WITH pages AS (FROM contributor_pages) SELECT 'contributors' AS kind, * FROM ({{page_ledger}}))
    UNION ALL
    (WITH pages AS (FROM commit_pages) SELECT 'commits' AS kind, * FROM ({{page_ledger}}))
), runs AS (
    SELECT repo_id, run_at, unnest(['contributors', 'commits']) AS kind
    FROM (SELECT repo_id, run_at FROM repo_responses UNION SELECT repo_id, run_at FROM ledger)
), totals AS (
    SELECT repo_id, run_at, kind, count(*) FILTER (accepted)::INT AS accepted_pages,
           coalesce(sum(l.records) FILTER (accepted), 0)::BIGINT AS records,
           count(*) FILTER (NOT accepted)::INT AS unused_pages, arg_max(l.records, page) FILTER (accepted) AS last_size
    FROM runs LEFT JOIN ledger l USING (repo_id, run_at, kind)
    GROUP BY ALL
)
SELECT t.* EXCLUDE (last_size),
       CASE WHEN last_size < 100 THEN 'complete' WHEN n.page IS NULL THEN 'missing_page'
            WHEN n.status != 200 THEN 'http_error' ELSE 'bad_body' END AS stop_reason
FROM totals t LEFT JOIN ledger n
  ON n.repo_id = t.repo_id AND n.run_at = t.run_at AND n.kind = t.kind AND n.page = accepted_pages + 1
