-- Every commit record, with the reason why it is malformed.
WITH pages AS (FROM commit_pages), flat AS (
    SELECT *, record ->> 'sha' AS sha, record ->> '$.author.login' AS login,
           record ->> '$.commit.author.name' AS author_name, record ->> '$.commit.author.email' AS author_email,
           try_cast(regexp_extract(record ->> '$.commit.author.date', '^\d.*T.*(Z|[+-][\d:]+)$') AS TIMESTAMPTZ)
               AS committed_at,
           if(json_exists(record, '$.commit.message'), record ->> '$.commit.message', '') AS message
    FROM ({{page_records}})
)
SELECT *, CASE
    WHEN json_type(record) != 'OBJECT' THEN 'not_object'
    WHEN sha IS NULL OR (record ->> 'commit') IS NULL THEN 'missing'
    WHEN NOT list_has_all(['OBJECT', 'NULL'], json_type(record, ['$.author', '$.commit', '$.commit.author']))
      OR NOT list_has_all(['VARCHAR', 'NULL'], json_type(record,
             ['$.sha', '$.author.login', '$.commit.author.name', '$.commit.author.email', '$.commit.message']))
      OR committed_at IS NULL AND (record ->> '$.commit.author.date') IS NOT NULL THEN 'bad_value'
    WHEN length(sha) > 40 OR length(author_name) > 255 OR length(author_email) > 255 THEN 'too_long'
END AS reason
FROM flat
