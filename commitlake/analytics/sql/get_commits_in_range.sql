SELECT sha, author_name, message, committed_at FROM ({{commits_between}}) ORDER BY committed_at DESC, sha
