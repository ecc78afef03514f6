-- Daily warehouse bills by the day's price and by the price in force at each record's start.
WITH used AS (
    SELECT account_id, workspace_id, usage_metadata.warehouse_id AS warehouse_id, usage_date AS billing_date, cloud, sku_name,
           usage_start_time, usage_quantity, record_id
    FROM billing_usage
    WHERE usage_unit = 'DBU' AND usage_metadata.warehouse_id IS NOT NULL AND usage_date < DATE '2025-04-01'
),
by_day AS (
    SELECT u.*, c.currency_code, c.pricing
    FROM used u JOIN price_calendar c
      ON u.account_id = c.account_id AND u.cloud = c.cloud AND u.sku_name = c.sku_name AND u.billing_date = c.billing_date
    WHERE c.usage_unit = 'DBU'
),
by_use AS (
    SELECT u.*, p.currency_code, p.pricing."default" AS pricing
    FROM used u JOIN list_prices p
      ON u.account_id = p.account_id AND u.cloud = p.cloud AND u.sku_name = p.sku_name
     AND u.usage_start_time >= p.price_start_time AND (p.price_end_time IS NULL OR u.usage_start_time < p.price_end_time)
    WHERE p.usage_unit = 'DBU'
    QUALIFY row_number() OVER (PARTITION BY u.record_id, p.currency_code ORDER BY p.price_start_time DESC) = 1
),
sums AS (
    SELECT account_id, workspace_id, warehouse_id, billing_date, cloud, currency_code,
           CAST(sum(coalesce(d, 0)) AS DECIMAL(38, 6)) AS day_cost, CAST(sum(coalesce(u, 0)) AS DECIMAL(38, 6)) AS use_cost
    FROM (SELECT *, usage_quantity * pricing AS d, NULL AS u FROM by_day
          UNION ALL SELECT *, NULL, usage_quantity * pricing FROM by_use)
    GROUP BY ALL
)
SELECT *, CAST(use_cost - day_cost AS DECIMAL(38, 6)) AS difference FROM sums
