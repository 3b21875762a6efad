WITH sizes AS (FROM ({{parse_languages}}) WHERE repo_id IN (SELECT id FROM repositories))
FROM ({{merged_languages}})
