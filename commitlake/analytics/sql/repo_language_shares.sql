SELECT repo_id, language,
       ((bytes::HUGEINT * 20000 + whole) // nullif(2 * whole, 0) * 0.01)::DECIMAL(20, 2) AS percentage,
       (row_number() OVER (PARTITION BY repo_id ORDER BY bytes DESC NULLS FIRST, language))::INT AS position
FROM (SELECT *, sum(bytes) OVER (PARTITION BY repo_id) AS whole FROM languages)
