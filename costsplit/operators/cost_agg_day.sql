-- Daily cost table for the run of 2025-04-01 with the default weights,
-- written for DuckDB over the raw input tables. Used by the tests as an
-- independent statement of the allocation.
WITH hist AS (
    SELECT account_id, workspace_id, compute.warehouse_id AS warehouse_id,
           CAST(timezone('UTC', end_time) AS DATE) AS billing_date,
           executed_by, executed_by_user_id,
           total_task_duration_ms AS m1, execution_duration_ms AS m2, compilation_duration_ms AS m3
    FROM query_history
    WHERE compute.warehouse_id IS NOT NULL
      AND CAST(timezone('UTC', end_time) AS DATE) < DATE '2025-04-01'
),
per_user AS (
    SELECT account_id, workspace_id, warehouse_id, billing_date, executed_by, executed_by_user_id,
           CAST(sum(m1) AS BIGINT) AS s1, CAST(sum(m2) AS BIGINT) AS s2, CAST(sum(m3) AS BIGINT) AS s3,
           max(m1) AS x1, max(m2) AS x2, max(m3) AS x3
    FROM hist
    GROUP BY ALL
),
pooled AS (
    SELECT *,
           sum(s1) OVER w AS ps1, sum(s2) OVER w AS ps2, sum(s3) OVER w AS ps3,
           max(x1) OVER w AS px1, max(x2) OVER w AS px2, max(x3) OVER w AS px3
    FROM per_user
    WINDOW w AS (PARTITION BY account_id, workspace_id, warehouse_id, billing_date)
),
scored AS (
    SELECT account_id, workspace_id, warehouse_id, billing_date,
           executed_by AS user_name, executed_by_user_id AS user_id,
           coalesce(CAST(s1 AS DOUBLE) / nullif(CAST(px1 AS DOUBLE), 0) * 0.8e0, 0e0)
         + coalesce(CAST(s2 AS DOUBLE) / nullif(CAST(px2 AS DOUBLE), 0) * 0.15e0, 0e0)
         + coalesce(CAST(s3 AS DOUBLE) / nullif(CAST(px3 AS DOUBLE), 0) * 0.05e0, 0e0) AS user_score,
           coalesce(CAST(ps1 AS DOUBLE) / nullif(CAST(px1 AS DOUBLE), 0) * 0.8e0, 0e0)
         + coalesce(CAST(ps2 AS DOUBLE) / nullif(CAST(px2 AS DOUBLE), 0) * 0.15e0, 0e0)
         + coalesce(CAST(ps3 AS DOUBLE) / nullif(CAST(px3 AS DOUBLE), 0) * 0.05e0, 0e0) AS pool_score
    FROM pooled
),
shares AS (
    SELECT *,
           CAST(CAST(sign(raw) * floor(abs(raw) * 1e12 + 0.5e0) AS DECIMAL(19, 0)) * 0.000000000001
                AS DECIMAL(17, 14)) AS pct
    FROM (SELECT *, CASE WHEN pool_score = 0 THEN 0e0 ELSE 100e0 * user_score / pool_score END AS raw
          FROM scored)
),
usage AS (
    SELECT account_id, usage_metadata.warehouse_id AS warehouse_id, workspace_id, sku_name, cloud,
           usage_unit, usage_date AS billing_date,
           CAST(sum(usage_quantity) AS DECIMAL(20, 4)) AS usage_quantity
    FROM billing_usage
    WHERE usage_metadata.warehouse_id IS NOT NULL AND usage_date < DATE '2025-04-01'
    GROUP BY ALL
),
price_days AS (
    SELECT account_id, cloud, sku_name, currency_code, usage_unit, pricing."default" AS pricing,
           price_start_time,
           CAST(timezone('UTC', price_start_time) AS DATE) AS s,
           least(coalesce(CAST(timezone('UTC', price_end_time) AS DATE), DATE '2025-04-01'),
                 DATE '2025-04-01') AS e
    FROM list_prices
),
expanded AS (
    SELECT account_id, cloud, sku_name, currency_code, usage_unit, pricing, price_start_time,
           CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS billing_date
    FROM price_days
    WHERE s <= e
),
calendar AS (
    SELECT account_id, cloud, sku_name, currency_code, usage_unit, pricing, billing_date
    FROM (SELECT *, row_number() OVER (
                PARTITION BY account_id, cloud, sku_name, currency_code, usage_unit, billing_date
                ORDER BY price_start_time DESC, pricing DESC NULLS LAST) AS rn
          FROM expanded)
    WHERE rn = 1
),
priced AS (
    SELECT u.account_id, u.warehouse_id, u.workspace_id, u.sku_name, u.cloud, u.billing_date,
           c.currency_code, u.usage_quantity, u.usage_quantity * c.pricing AS cost
    FROM usage u
    JOIN calendar c
      ON u.account_id = c.account_id AND u.cloud = c.cloud AND u.sku_name = c.sku_name
     AND u.billing_date = c.billing_date
    WHERE u.usage_unit = 'DBU' AND c.usage_unit = 'DBU'
),
bill AS (
    SELECT account_id, workspace_id, warehouse_id, billing_date, cloud, currency_code,
           sum(usage_quantity) AS quantity, sum(cost) AS amount
    FROM priced
    GROUP BY ALL
),
infra AS (
    SELECT account_id, cloud, usage_metadata.warehouse_id AS warehouse_id, workspace_id,
           usage_date AS billing_date, currency_code, CAST(sum(cost) AS DECIMAL(38, 2)) AS cost
    FROM cloud_infra_cost
    WHERE usage_metadata.warehouse_id IS NOT NULL AND usage_date < DATE '2025-04-01'
    GROUP BY ALL
)
SELECT s.user_name, s.user_id, b.cloud, s.billing_date, s.account_id, s.warehouse_id, s.workspace_id,
       CAST(CAST(round(s.pct * CAST(b.quantity AS DECIMAL(20, 6)), 0) AS DECIMAL(35, 0)) * 0.01
            AS DECIMAL(38, 2)) AS dbu,
       CAST(CAST(round(s.pct * CAST(b.amount AS DECIMAL(20, 6)), 0) AS DECIMAL(35, 0)) * 0.01
            AS DECIMAL(38, 2)) AS dbu_cost,
       CAST(CAST(round(s.pct * CAST(i.cost AS DECIMAL(20, 2)), 0) AS DECIMAL(35, 0)) * 0.01
            AS DECIMAL(38, 2)) AS cloud_cost,
       b.currency_code,
       s.pct AS dbu_contribution_percent
FROM shares s
JOIN bill b
  ON s.account_id = b.account_id AND s.workspace_id = b.workspace_id
 AND s.warehouse_id = b.warehouse_id AND s.billing_date = b.billing_date
LEFT JOIN infra i
  ON b.account_id = i.account_id AND b.workspace_id = i.workspace_id
 AND b.warehouse_id = i.warehouse_id AND b.billing_date = i.billing_date
 AND b.cloud = i.cloud AND b.currency_code = i.currency_code
