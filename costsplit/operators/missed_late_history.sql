-- Counted statements updated after their day's allocation at 01:00:11 UTC the next day.
WITH s AS (
    SELECT statement_id, executed_by AS user_name, executed_by_user_id AS user_id, account_id, workspace_id,
           compute.warehouse_id AS warehouse_id, CAST(timezone('UTC', end_time) AS DATE) AS billing_date,
           execution_status, end_time, update_time,
           total_task_duration_ms, execution_duration_ms, compilation_duration_ms
    FROM query_history
    WHERE compute.warehouse_id IS NOT NULL AND CAST(timezone('UTC', end_time) AS DATE) < DATE '2025-04-01'
),
c AS (SELECT *, CAST(billing_date AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 3611 SECOND AS allocated_at FROM s)
SELECT statement_id, user_name, user_id, account_id, workspace_id, warehouse_id, billing_date, execution_status,
       end_time, update_time, allocated_at,
       CAST(epoch_us(update_time) - epoch_us(timezone('UTC', allocated_at)) AS DOUBLE) / 3600000000e0 AS hours_late,
       total_task_duration_ms, execution_duration_ms, compilation_duration_ms
FROM c
WHERE update_time > timezone('UTC', allocated_at)
