SELECT repo_id, whole::BIGINT AS commit_count, count(*) AS contributor_count,
       (min(place) FILTER (2 * so_far > whole))::INT AS bus_factor, arg_min(contributor_id, place) AS top_contributor_id,
       ((max(n) * 20000 + whole) // (2 * whole) * 0.01)::DECIMAL(20, 2) AS top_percentage
FROM (
    SELECT *, row_number() OVER ranking AS place, sum(n) OVER ranking AS so_far,
           sum(n) OVER (PARTITION BY repo_id) AS whole
    FROM ({{contributions}})
    WINDOW ranking AS (PARTITION BY repo_id ORDER BY n DESC, contributor_id)
)
GROUP BY repo_id, whole
