-- Each statement's metrics over the maximum of its pool (NULL warehouse ids form their own pool).
WITH h AS (
    SELECT statement_id, executed_by, executed_by_user_id, account_id, workspace_id,
           compute.warehouse_id AS warehouse_id, CAST(timezone('UTC', end_time) AS DATE) AS billing_date,
           total_task_duration_ms, execution_duration_ms, compilation_duration_ms
    FROM query_history
    WHERE CAST(timezone('UTC', end_time) AS DATE) < DATE '2025-04-01'
),
m AS (
    SELECT *,
           max(total_task_duration_ms) OVER w AS x1, max(execution_duration_ms) OVER w AS x2,
           max(compilation_duration_ms) OVER w AS x3
    FROM h
    WINDOW w AS (PARTITION BY account_id, workspace_id, warehouse_id, billing_date)
)
SELECT statement_id, executed_by, executed_by_user_id, account_id, workspace_id, warehouse_id, billing_date,
       CAST(total_task_duration_ms AS DOUBLE) / nullif(CAST(x1 AS DOUBLE), 0) AS total_task_duration_ms,
       CAST(execution_duration_ms AS DOUBLE) / nullif(CAST(x2 AS DOUBLE), 0) AS execution_duration_ms,
       CAST(compilation_duration_ms AS DOUBLE) / nullif(CAST(x3 AS DOUBLE), 0) AS compilation_duration_ms
FROM m
