WITH primaries AS (
    SELECT first(id ORDER BY bytes DESC, language) AS id FROM languages WHERE bytes > 0 GROUP BY repo_id
)
SELECT language, count(*) AS repo_count, sum(bytes)::BIGINT AS total_bytes,
       ((sum(bytes) * 20000 + whole) // nullif(2 * whole, 0) * 0.01)::DECIMAL(20, 2) AS percentage,
       count(*) FILTER (id IN (FROM primaries)) AS primary_repo_count
FROM (SELECT *, sum(bytes) OVER () AS whole FROM languages)
GROUP BY language, whole
ORDER BY total_bytes DESC NULLS LAST, language
