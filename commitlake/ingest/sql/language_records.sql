-- Every language record, with the reason why it is malformed.
WITH responses AS (FROM language_responses)
SELECT *, (
    SELECT min(CASE
        WHEN type != 'NULL' AND (type NOT IN ('BIGINT', 'UBIGINT') OR try_cast(value::VARCHAR AS BIGINT) IS NULL)
            THEN 'bad_value'
        WHEN length(key) > 100 THEN 'too_long'
    END)
    FROM json_each(record)
) AS reason
FROM ({{response_records}})
