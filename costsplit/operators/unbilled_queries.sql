-- Pools with counted statements before 2025-04-01 but no priced DBU bill.
WITH stmts AS (
    SELECT account_id, workspace_id, compute.warehouse_id AS warehouse_id,
           CAST(timezone('UTC', end_time) AS DATE) AS billing_date, executed_by
    FROM query_history
    WHERE compute.warehouse_id IS NOT NULL AND CAST(timezone('UTC', end_time) AS DATE) < DATE '2025-04-01'
)
SELECT account_id, workspace_id, warehouse_id, billing_date, CAST(count(*) AS BIGINT) AS statements,
       CAST(count(DISTINCT executed_by) AS BIGINT) AS users
FROM stmts s
WHERE NOT EXISTS (SELECT 1 FROM usage_priced p
                  WHERE p.account_id = s.account_id AND p.workspace_id = s.workspace_id
                    AND p.warehouse_id = s.warehouse_id AND p.billing_date = s.billing_date)
GROUP BY account_id, workspace_id, warehouse_id, billing_date
