-- Monthly priced usage per account, cloud, SKU and currency.
SELECT account_id, cloud, sku_name, CAST(date_trunc('month', billing_date) AS DATE) AS month, currency_code,
       CAST(sum(usage_quantity) AS DECIMAL(30, 4)) AS usage_quantity,
       CAST(round(sum(usage_quantity_cost), 2) AS DECIMAL(38, 2)) AS list_cost
FROM usage_priced
GROUP BY ALL
