SELECT DISTINCT * FROM commit_feed
WHERE length(sha) <= 40 AND coalesce(length(author_name), 0) <= 255 AND coalesce(length(author_email), 0) <= 255
  AND repo_id IN (SELECT id FROM repositories)
  AND (contributor_id IS NULL OR contributor_id IN (SELECT id FROM contributors))
