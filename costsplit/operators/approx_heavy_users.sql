-- Users running at least 5% of a warehouse's statements in a month (exact shares).
WITH s AS (
    SELECT compute.warehouse_id AS warehouse_id,
           CAST(date_trunc('month', CAST(timezone('UTC', end_time) AS DATE)) AS DATE) AS month, executed_by
    FROM query_history
    WHERE compute.warehouse_id IS NOT NULL AND CAST(timezone('UTC', end_time) AS DATE) < DATE '2025-04-01'
),
u AS (SELECT warehouse_id, month, executed_by, count(*) AS n FROM s GROUP BY ALL),
t AS (SELECT warehouse_id, month, count(*) AS total FROM s GROUP BY ALL)
SELECT u.warehouse_id, u.month, u.executed_by, CAST(u.n AS DOUBLE) / CAST(t.total AS DOUBLE) AS share
FROM u JOIN t ON u.warehouse_id = t.warehouse_id AND u.month = t.month
WHERE CAST(u.n AS DOUBLE) / CAST(t.total AS DOUBLE) >= 0.05e0
