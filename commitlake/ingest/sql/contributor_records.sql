-- Every contributor record, with the reason why it is skipped or malformed.
WITH pages AS (FROM contributor_pages), flat AS (
    SELECT *, try_cast(record ->> 'id' AS BIGINT) AS id, record ->> 'login' AS login,
           record ->> 'avatar_url' AS avatar_url, record ->> 'html_url' AS profile_url,
           if(json_exists(record, '$.type'), record ->> 'type', 'User') AS type
    FROM ({{page_records}})
)
SELECT *, CASE
    WHEN type = 'Anonymous' THEN 'anonymous'
    WHEN json_type(record) != 'OBJECT' THEN 'not_object'
    WHEN (record ->> 'id') IS NULL OR login IS NULL THEN 'missing'
    WHEN id IS NULL OR json_type(record, '$.id') NOT IN ('BIGINT', 'UBIGINT')
      OR NOT list_has_all(['VARCHAR', 'NULL'], json_type(record, ['$.login', '$.avatar_url', '$.html_url', '$.type']))
        THEN 'bad_value'
    WHEN length(login) > 255 OR length(avatar_url) > 500 OR length(profile_url) > 500 OR length(type) > 50
        THEN 'too_long'
END AS reason
FROM flat
