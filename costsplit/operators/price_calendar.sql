-- One price per account, cloud, SKU, currency, unit and day up to 2025-04-01; the latest start wins.
WITH price_days AS (
    SELECT account_id, cloud, sku_name, currency_code, usage_unit, pricing."default" AS pricing, price_start_time,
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
)
SELECT account_id, cloud, sku_name, currency_code, usage_unit, pricing, billing_date
FROM (SELECT *, row_number() OVER (
            PARTITION BY account_id, cloud, sku_name, currency_code, usage_unit, billing_date
            ORDER BY price_start_time DESC, pricing DESC NULLS LAST) AS rn
      FROM expanded)
WHERE rn = 1
