SELECT (row_number() OVER (ORDER BY bytes DESC NULLS FIRST, language, repo_id))::INT AS position, language, percentage
FROM ({{language_percentages}})
