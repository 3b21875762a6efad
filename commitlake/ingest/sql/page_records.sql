-- The elements of the accepted rows of `pages`.
SELECT repo_id, run_at, page, pos::INT AS pos, (records_before + pos + 1)::INT AS seq,
       coalesce(record, 'null'::JSON) AS record
FROM (
    SELECT repo_id, run_at, page, records_before,
           unnest(range(records)) AS pos, unnest(json_extract(body, '$[*]')) AS record
    FROM ({{page_ledger}})
    WHERE accepted
)
