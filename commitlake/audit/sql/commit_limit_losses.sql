SELECT sha, repo_id, committed_at, seq::BIGINT AS lowest_seq
FROM ({{commit_records}}) ANTI JOIN commits USING (sha)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY sha ORDER BY seq, run_at, repo_id) = 1 AND seq > 1000
