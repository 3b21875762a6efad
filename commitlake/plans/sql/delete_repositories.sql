SELECT id AS repo_id, deleted, if(deleted, 0, c) AS commits_left, if(deleted, 0, l) AS languages_left,
       if(deleted, 0, s) AS log_rows_left, if(deleted, c + l + s, 0) AS rows_removed
FROM (
    SELECT id, EXISTS (FROM delete_requests WHERE repo_id = r.id) AS deleted,
           (SELECT count(*) FROM commits WHERE repo_id = r.id) AS c,
           (SELECT count(*) FROM languages WHERE repo_id = r.id) AS l,
           (SELECT count(*) FROM sync_log WHERE repo_id = r.id) AS s
    FROM repositories r
)
