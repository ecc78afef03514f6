-- Each counted statement's unrounded share of its pool's bill, with its status and text.
WITH h AS (
    SELECT statement_id, executed_by, executed_by_user_id, account_id, workspace_id,
           compute.warehouse_id AS warehouse_id, CAST(timezone('UTC', end_time) AS DATE) AS billing_date,
           execution_status, statement_text,
           total_task_duration_ms AS m1, execution_duration_ms AS m2, compilation_duration_ms AS m3
    FROM query_history
    WHERE compute.warehouse_id IS NOT NULL AND CAST(timezone('UTC', end_time) AS DATE) < DATE '2025-04-01'
),
stats AS (
    SELECT account_id, workspace_id, warehouse_id, billing_date,
           max(m1) AS x1, max(m2) AS x2, max(m3) AS x3,
           CAST(sum(m1) AS BIGINT) AS s1, CAST(sum(m2) AS BIGINT) AS s2, CAST(sum(m3) AS BIGINT) AS s3
    FROM h GROUP BY ALL
),
scored AS (
    SELECT h.*,
           coalesce(CAST(m1 AS DOUBLE) / nullif(CAST(x1 AS DOUBLE), 0) * 0.8e0, 0e0)
         + coalesce(CAST(m2 AS DOUBLE) / nullif(CAST(x2 AS DOUBLE), 0) * 0.15e0, 0e0)
         + coalesce(CAST(m3 AS DOUBLE) / nullif(CAST(x3 AS DOUBLE), 0) * 0.05e0, 0e0) AS score,
           coalesce(CAST(s1 AS DOUBLE) / nullif(CAST(x1 AS DOUBLE), 0) * 0.8e0, 0e0)
         + coalesce(CAST(s2 AS DOUBLE) / nullif(CAST(x2 AS DOUBLE), 0) * 0.15e0, 0e0)
         + coalesce(CAST(s3 AS DOUBLE) / nullif(CAST(x3 AS DOUBLE), 0) * 0.05e0, 0e0) AS pool_score
    FROM h JOIN stats USING (account_id, workspace_id, warehouse_id, billing_date)
),
usage AS (
    SELECT account_id, usage_metadata.warehouse_id AS warehouse_id, workspace_id, sku_name, cloud, usage_unit,
           usage_date AS billing_date, CAST(sum(usage_quantity) AS DECIMAL(20, 4)) AS usage_quantity
    FROM billing_usage
    WHERE usage_metadata.warehouse_id IS NOT NULL AND usage_date < DATE '2025-04-01'
    GROUP BY ALL
),
bill AS (
    SELECT u.account_id, u.workspace_id, u.warehouse_id, u.billing_date, u.cloud, c.currency_code,
           sum(u.usage_quantity) AS quantity, sum(u.usage_quantity * c.pricing) AS amount
    FROM usage u
    JOIN price_calendar c
      ON u.account_id = c.account_id AND u.cloud = c.cloud AND u.sku_name = c.sku_name
     AND u.billing_date = c.billing_date
    WHERE u.usage_unit = 'DBU' AND c.usage_unit = 'DBU'
    GROUP BY ALL
),
infra AS (
    SELECT account_id, cloud, usage_metadata.warehouse_id AS warehouse_id, workspace_id,
           usage_date AS billing_date, currency_code, CAST(sum(cost) AS DECIMAL(38, 2)) AS cost
    FROM cloud_infra_cost
    WHERE usage_metadata.warehouse_id IS NOT NULL AND usage_date < DATE '2025-04-01'
    GROUP BY ALL
),
shared AS (
    SELECT *, CASE WHEN pool_score = 0 THEN 0e0 ELSE 100e0 * score / pool_score END AS share_percent
    FROM scored
)
SELECT s.statement_id, s.executed_by AS user_name, s.executed_by_user_id AS user_id, s.account_id,
       s.workspace_id, s.warehouse_id, s.billing_date, b.cloud, b.currency_code, s.share_percent,
       s.share_percent * CAST(b.quantity AS DOUBLE) / 100e0 AS dbu,
       s.share_percent * CAST(b.amount AS DOUBLE) / 100e0 AS dbu_cost,
       s.share_percent * CAST(i.cost AS DOUBLE) / 100e0 AS cloud_cost,
       s.execution_status, s.statement_text
FROM shared s
JOIN bill b
  ON s.account_id = b.account_id AND s.workspace_id = b.workspace_id AND s.warehouse_id = b.warehouse_id
 AND s.billing_date = b.billing_date
LEFT JOIN infra i
  ON b.account_id = i.account_id AND b.workspace_id = i.workspace_id AND b.warehouse_id = i.warehouse_id
 AND b.billing_date = i.billing_date AND b.cloud = i.cloud AND b.currency_code = i.currency_code
