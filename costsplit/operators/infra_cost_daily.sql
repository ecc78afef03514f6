-- Infrastructure cost per warehouse pool, cloud, day and currency.
SELECT account_id, cloud, usage_metadata.warehouse_id AS warehouse_id, workspace_id, usage_date AS billing_date,
       CAST(sum(cost) AS DECIMAL(38, 2)) AS cost, currency_code
FROM cloud_infra_cost
WHERE usage_metadata.warehouse_id IS NOT NULL
GROUP BY account_id, cloud, usage_metadata.warehouse_id, workspace_id, usage_date, currency_code
