-- Metered quantity per warehouse pool, SKU, cloud, unit and day.
SELECT account_id, usage_metadata.warehouse_id AS warehouse_id, workspace_id, sku_name, cloud, usage_unit,
       usage_date AS billing_date, CAST(sum(usage_quantity) AS DECIMAL(20, 4)) AS usage_quantity
FROM billing_usage
WHERE usage_metadata.warehouse_id IS NOT NULL
GROUP BY ALL
