-- Every repository record, with the reason why it is malformed.
WITH responses AS (FROM repo_responses), flat AS (
    SELECT *, repo_id AS id, record ->> 'name' AS name, record ->> 'full_name' AS full_name,
           record ->> 'description' AS description, record ->> 'html_url' AS url,
           try_cast(record ->> 'stargazers_count' AS INT) AS stars,
           try_cast(record ->> 'forks_count' AS INT) AS forks,
           try_cast(record ->> 'open_issues_count' AS INT) AS open_issues,
           record ->> 'default_branch' AS default_branch,
           try_cast(regexp_extract(record ->> 'created_at', '^\d.*T.*(Z|[+-][\d:]+)$') AS TIMESTAMPTZ) AS created_at,
           try_cast(regexp_extract(record ->> 'updated_at', '^\d.*T.*(Z|[+-][\d:]+)$') AS TIMESTAMPTZ) AS updated_at
    FROM ({{response_records}})
)
SELECT *, CASE
    WHEN NOT list_has_all(json_keys(record), ['html_url', 'stargazers_count', 'forks_count', 'open_issues_count',
                                              'default_branch', 'created_at', 'updated_at'])
      OR (record ->> 'id') IS NULL OR name IS NULL OR full_name IS NULL THEN 'missing'
    WHEN NOT list_has_all(['VARCHAR', 'NULL'],
             json_type(record, ['$.name', '$.full_name', '$.description', '$.html_url', '$.default_branch']))
      OR NOT list_has_all(['BIGINT', 'UBIGINT', 'NULL'],
             json_type(record, ['$.id', '$.stargazers_count', '$.forks_count', '$.open_issues_count']))
      OR try_cast(record ->> 'id' AS BIGINT) IS NULL
      OR stars IS NULL AND (record ->> 'stargazers_count') IS NOT NULL
      OR forks IS NULL AND (record ->> 'forks_count') IS NOT NULL
      OR open_issues IS NULL AND (record ->> 'open_issues_count') IS NOT NULL
      OR created_at IS NULL AND (record ->> 'created_at') IS NOT NULL
      OR updated_at IS NULL AND (record ->> 'updated_at') IS NOT NULL THEN 'bad_value'
    WHEN length(name) > 255 OR length(full_name) > 255 OR length(url) > 500 OR length(default_branch) > 100
        THEN 'too_long'
END AS reason
FROM flat
