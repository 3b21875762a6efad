-- Every repository record, with name_clash as a further reason.
WITH parsed AS ({{repository_records}}), claims AS (
    SELECT * FROM parsed
    WHERE reason IS NULL AND id NOT IN (SELECT id FROM repositories)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_at) = 1
), losers AS (
    SELECT id FROM claims
    QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY run_at, repo_id) > 1
         OR full_name IN (SELECT full_name FROM repositories)
)
SELECT * REPLACE (coalesce(reason, if(id IN (FROM losers), 'name_clash', NULL)) AS reason) FROM parsed
