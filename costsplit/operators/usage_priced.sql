-- Daily DBU usage per pool and SKU with its price and priced amount.
WITH usage AS (
    SELECT account_id, usage_metadata.warehouse_id AS warehouse_id, workspace_id, sku_name, cloud, usage_unit,
           usage_date AS billing_date, CAST(sum(usage_quantity) AS DECIMAL(20, 4)) AS usage_quantity
    FROM billing_usage
    WHERE usage_metadata.warehouse_id IS NOT NULL
    GROUP BY ALL
)
SELECT u.account_id, u.warehouse_id, u.workspace_id, u.sku_name, u.cloud, u.billing_date, c.currency_code,
       u.usage_quantity, c.pricing, CAST(u.usage_quantity * c.pricing AS DECIMAL(31, 6)) AS usage_quantity_cost
FROM usage u
JOIN price_calendar c
  ON u.account_id = c.account_id AND u.cloud = c.cloud AND u.sku_name = c.sku_name
 AND u.billing_date = c.billing_date
WHERE u.usage_unit = 'DBU' AND c.usage_unit = 'DBU'
