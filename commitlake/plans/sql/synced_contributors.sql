-- `contributors` after the contributor records of `runs`.
WITH accounts AS (FROM ({{contributor_records}}) SEMI JOIN runs USING (repo_id, run_at))
FROM ({{merged_contributors}})
