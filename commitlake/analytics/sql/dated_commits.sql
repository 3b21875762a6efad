-- The commits that have a date, with its UTC clock time and the first day of its month.
SELECT *, timezone('UTC', committed_at) AS clock, date_trunc('month', timezone('UTC', committed_at))::DATE AS month
FROM commits
WHERE committed_at IS NOT NULL
