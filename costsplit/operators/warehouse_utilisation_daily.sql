-- Billed DBU beside statement work per warehouse-day pool before 2025-04-01.
WITH billed AS (
    SELECT account_id, workspace_id, usage_metadata.warehouse_id AS warehouse_id, usage_date AS billing_date,
           CAST(sum(usage_quantity) AS DECIMAL(30, 4)) AS billed_quantity
    FROM billing_usage
    WHERE usage_metadata.warehouse_id IS NOT NULL AND usage_unit = 'DBU' AND usage_date < DATE '2025-04-01'
    GROUP BY ALL
),
work AS (
    SELECT account_id, workspace_id, compute.warehouse_id AS warehouse_id,
           CAST(timezone('UTC', end_time) AS DATE) AS billing_date,
           CAST(count(*) AS BIGINT) AS statements,
           CAST(coalesce(sum(total_task_duration_ms), 0) AS DOUBLE) / 3600000e0 AS task_hours
    FROM query_history
    WHERE compute.warehouse_id IS NOT NULL AND CAST(timezone('UTC', end_time) AS DATE) < DATE '2025-04-01'
    GROUP BY ALL
)
SELECT coalesce(b.account_id, w.account_id) AS account_id, coalesce(b.workspace_id, w.workspace_id) AS workspace_id,
       coalesce(b.warehouse_id, w.warehouse_id) AS warehouse_id, coalesce(b.billing_date, w.billing_date) AS billing_date,
       coalesce(b.billed_quantity, CAST(0 AS DECIMAL(30, 4))) AS billed_quantity,
       coalesce(w.statements, CAST(0 AS BIGINT)) AS statements,
       coalesce(w.task_hours, 0e0) AS task_hours,
       CASE WHEN coalesce(w.task_hours, 0e0) > 0 THEN CAST(b.billed_quantity AS DOUBLE) / w.task_hours END
           AS quantity_per_task_hour
FROM billed b
FULL OUTER JOIN work w
  ON b.account_id = w.account_id AND b.workspace_id = w.workspace_id AND b.warehouse_id = w.warehouse_id
 AND b.billing_date = w.billing_date
