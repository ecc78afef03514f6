-- Weighted score of each statement's normalised metrics, NULL terms as 0.
SELECT statement_id, executed_by, executed_by_user_id, account_id, workspace_id, warehouse_id, billing_date,
       coalesce(total_task_duration_ms * 0.8e0, 0e0) + coalesce(execution_duration_ms * 0.15e0, 0e0)
       + coalesce(compilation_duration_ms * 0.05e0, 0e0) AS score
FROM metrics_normalized
