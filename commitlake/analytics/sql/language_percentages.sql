-- Every language row with its share of all bytes.
SELECT *, ((bytes::HUGEINT * 20000 + whole) // nullif(2 * whole, 0) * 0.01)::DECIMAL(20, 2) AS percentage
FROM (SELECT *, sum(bytes) OVER () AS whole FROM languages)
