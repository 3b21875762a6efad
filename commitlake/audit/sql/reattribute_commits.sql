WITH addressed AS (SELECT *, nullif(lower(trim(author_email, ' ')), '') AS address FROM commits)
SELECT sha, repo_id, address, owner AS contributor_id, evidence
FROM addressed a JOIN (
    SELECT address, min(contributor_id) AS owner, count(contributor_id) AS evidence
    FROM addressed GROUP BY address HAVING count(DISTINCT contributor_id) = 1
) USING (address)
WHERE a.contributor_id IS NULL
