-- Re-delivered statements per billing day of the raw history.
WITH h AS (SELECT q AS r, statement_id, CAST(timezone('UTC', end_time) AS DATE) AS billing_date FROM query_history q),
conflicts AS (
    SELECT statement_id, count(DISTINCT r) > 1 AS conflict FROM h GROUP BY statement_id
),
per_day AS (
    SELECT billing_date, statement_id, count(*) AS n FROM h GROUP BY billing_date, statement_id
)
SELECT d.billing_date, CAST(sum(d.n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_statements,
       CAST(sum(d.n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE c.conflict) AS BIGINT) AS conflicting_statements
FROM per_day d LEFT JOIN conflicts c ON c.statement_id = d.statement_id
GROUP BY d.billing_date
