-- The distinct rows of `pages`, with their number of records and whether they are accepted.
WITH sized AS (
    SELECT DISTINCT repo_id, run_at, page, status, body, landed_at,
           CASE WHEN status = 200 AND json_valid(body)
                THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body)::INT END END AS records
    FROM pages
)
SELECT *,
       records IS NOT NULL
           AND count(*) FILTER (page >= 1 AND records >= 100) OVER earlier = page - 1 AS accepted,
       coalesce(sum(records) FILTER (page >= 1) OVER earlier, 0)::INT AS records_before
FROM sized
WINDOW earlier AS (PARTITION BY repo_id, run_at ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
