-- The commits that the feed adds.
SELECT sha, repo_id, contributor_id, author_name, author_email, message, committed_at, received_at AS inserted_at
FROM ({{valid_feed_rows}}) ANTI JOIN commits USING (sha)
QUALIFY row_number() OVER (PARTITION BY sha ORDER BY feed_id) = 1
