WITH members AS (SELECT *, count(*) OVER (PARTITION BY repo_id) AS people FROM ({{contributions}})), pairs AS (
    SELECT a.repo_id, b.repo_id AS related_repo_id, count(*) AS shared_contributors,
           count(*) / (a.people + b.people - count(*)) AS similarity
    FROM members a JOIN members b ON a.contributor_id = b.contributor_id AND a.repo_id != b.repo_id
    GROUP BY a.repo_id, b.repo_id, a.people, b.people
)
SELECT repo_id, (row_number() OVER ranking)::INT AS rank, related_repo_id, shared_contributors, similarity
FROM pairs
WINDOW ranking AS (PARTITION BY repo_id ORDER BY similarity DESC, shared_contributors DESC, related_repo_id)
QUALIFY rank <= 5
