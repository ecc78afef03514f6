-- Each user's score and percent of each warehouse-day pool (run of 2025-04-01, default weights).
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
)
SELECT account_id, workspace_id, warehouse_id, billing_date, user_name, user_id, user_score, pool_score,
       CAST(CAST(sign(raw) * floor(abs(raw) * 1e12 + 0.5e0) AS DECIMAL(19, 0)) * 0.000000000001
            AS DECIMAL(17, 14)) AS dbu_contribution_percent
FROM (SELECT *, CASE WHEN pool_score = 0 THEN 0e0 ELSE 100e0 * user_score / pool_score END AS raw FROM scored)
