FROM (
    SELECT id AS repo_id, unnest(['name', 'full_name', 'description', 'url', 'default_branch']) AS column_name,
           unnest([r.name, r.full_name, r.description, r.url, r.default_branch]) AS stored_value,
           unnest([s.name, s.full_name, s.description, s.url, s.default_branch]) AS source_value, run_at AS seen_at
    FROM repositories r
    JOIN (SELECT DISTINCT ON (id) * FROM ({{parse_repositories}}) ORDER BY id, run_at DESC) s USING (id)
)
WHERE stored_value IS DISTINCT FROM source_value
