WITH pages AS (FROM commit_pages)
SELECT repo_id, run_at, page, records, records_before,
       max(landed_at) OVER (PARTITION BY repo_id, run_at ORDER BY page) AS released_at
FROM ({{page_ledger}})
WHERE accepted
