-- Pairs of prices of one account, cloud, SKU, currency and unit covering a common day.
WITH iv AS (
    SELECT account_id, cloud, sku_name, currency_code, usage_unit, pricing."default" AS pricing,
           price_start_time, price_end_time,
           CAST(timezone('UTC', price_start_time) AS DATE) AS s,
           least(coalesce(CAST(timezone('UTC', price_end_time) AS DATE), DATE '2025-04-01'),
                 DATE '2025-04-01') AS e
    FROM list_prices
)
SELECT a.account_id, a.cloud, a.sku_name, a.currency_code, a.usage_unit,
       a.price_start_time AS first_start, b.price_start_time AS second_start,
       CAST(datediff('day', greatest(a.s, b.s), least(a.e, b.e)) + 1 AS INTEGER) AS overlap_days
FROM iv a
JOIN iv b
  ON a.account_id = b.account_id AND a.cloud = b.cloud AND a.sku_name = b.sku_name
 AND a.currency_code = b.currency_code AND a.usage_unit = b.usage_unit
WHERE a.s <= a.e AND b.s <= b.e AND a.s <= b.e AND b.s <= a.e
  AND (a.price_start_time < b.price_start_time
       OR (a.price_start_time = b.price_start_time AND a.pricing < b.pricing)
       OR (a.price_start_time = b.price_start_time AND a.pricing = b.pricing
           AND a.price_end_time < b.price_end_time))
