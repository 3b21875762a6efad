WITH accounts AS ({{contributor_records}})
FROM ({{merged_contributors}})
