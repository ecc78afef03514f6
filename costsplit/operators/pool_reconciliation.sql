-- Each pool's priced bill beside what was allocated to its users, every usage day.
WITH usage AS (
    SELECT account_id, usage_metadata.warehouse_id AS warehouse_id, workspace_id, sku_name, cloud, usage_unit,
           usage_date AS billing_date, CAST(sum(usage_quantity) AS DECIMAL(20, 4)) AS usage_quantity
    FROM billing_usage
    WHERE usage_metadata.warehouse_id IS NOT NULL
    GROUP BY ALL
),
bill AS (
    SELECT u.account_id, u.workspace_id, u.warehouse_id, u.billing_date, u.cloud, c.currency_code,
           CAST(sum(u.usage_quantity) AS DECIMAL(20, 4)) AS billed_dbu,
           CAST(round(sum(u.usage_quantity * c.pricing), 2) AS DECIMAL(38, 2)) AS billed_dbu_cost
    FROM usage u
    JOIN price_calendar c
      ON u.account_id = c.account_id AND u.cloud = c.cloud AND u.sku_name = c.sku_name
     AND u.billing_date = c.billing_date
    WHERE u.usage_unit = 'DBU' AND c.usage_unit = 'DBU'
    GROUP BY ALL
),
alloc AS (
    SELECT account_id, workspace_id, warehouse_id, billing_date, cloud, currency_code,
           sum(dbu) AS allocated_dbu, sum(dbu_cost) AS allocated_dbu_cost
    FROM cost_agg_day GROUP BY ALL
),
pools AS (
    SELECT DISTINCT account_id, workspace_id, compute.warehouse_id AS warehouse_id,
           CAST(timezone('UTC', end_time) AS DATE) AS billing_date
    FROM query_history
    WHERE compute.warehouse_id IS NOT NULL AND CAST(timezone('UTC', end_time) AS DATE) < DATE '2025-04-01'
)
SELECT b.account_id, b.workspace_id, b.warehouse_id, b.billing_date, b.cloud, b.currency_code,
       b.billed_dbu, b.billed_dbu_cost,
       CAST(coalesce(a.allocated_dbu, 0) AS DECIMAL(38, 2)) AS allocated_dbu,
       CAST(coalesce(a.allocated_dbu_cost, 0) AS DECIMAL(38, 2)) AS allocated_dbu_cost,
       CAST(b.billed_dbu_cost - coalesce(a.allocated_dbu_cost, 0) AS DECIMAL(38, 2)) AS residual_dbu_cost,
       p.account_id IS NOT NULL AS has_statements
FROM bill b
LEFT JOIN alloc a
  ON a.account_id = b.account_id AND a.workspace_id = b.workspace_id AND a.warehouse_id = b.warehouse_id
 AND a.billing_date = b.billing_date AND a.cloud = b.cloud AND a.currency_code = b.currency_code
LEFT JOIN pools p
  ON p.account_id = b.account_id AND p.workspace_id = b.workspace_id AND p.warehouse_id = b.warehouse_id
 AND p.billing_date = b.billing_date
