-- DBU usage that no price in any currency covers.
WITH usage AS (
    SELECT account_id, usage_metadata.warehouse_id AS warehouse_id, workspace_id, sku_name, cloud, usage_unit,
           usage_date AS billing_date, CAST(sum(usage_quantity) AS DECIMAL(20, 4)) AS usage_quantity
    FROM billing_usage
    WHERE usage_metadata.warehouse_id IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, warehouse_id, workspace_id, sku_name, cloud, billing_date, usage_quantity
FROM usage u
WHERE usage_unit = 'DBU'
  AND NOT EXISTS (SELECT 1 FROM price_calendar c
                  WHERE c.usage_unit = 'DBU' AND c.account_id = u.account_id AND c.cloud = u.cloud
                    AND c.sku_name = u.sku_name AND c.billing_date = u.billing_date)
