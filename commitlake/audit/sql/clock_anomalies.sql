SELECT repo_id, anomaly, count(*) AS commit_count, min(committed_at) AS earliest, max(committed_at) AS latest
FROM (
    SELECT repo_id, committed_at,
           CASE WHEN epoch_us(committed_at) - epoch_us(inserted_at) > 86400000000 THEN 'after_load'
                WHEN epoch_us(created_at) - epoch_us(committed_at) > 365 * 86400000000 THEN 'before_creation'
           END AS anomaly
    FROM commits JOIN repositories ON id = repo_id
)
WHERE anomaly IS NOT NULL
GROUP BY ALL
