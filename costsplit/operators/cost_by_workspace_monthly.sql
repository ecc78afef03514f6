SELECT account_id, workspace_id, CAST(date_trunc('month', billing_date) AS DATE) AS month, currency_code,
       CAST(sum(dbu) AS DECIMAL(38, 2)) AS dbu, CAST(sum(dbu_cost) AS DECIMAL(38, 2)) AS dbu_cost,
       CAST(sum(cloud_cost) AS DECIMAL(38, 2)) AS cloud_cost,
       CAST(count(DISTINCT user_name) AS BIGINT) AS users
FROM cost_agg_day GROUP BY ALL
