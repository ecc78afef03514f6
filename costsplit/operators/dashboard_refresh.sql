-- The dashboard's monthly totals per filter dimension, from cost rows in which rows equal in every column count once.
SELECT dimension, value, CAST(date_trunc('month', billing_date) AS DATE) AS month, currency_code,
       CAST(sum(total_cost) AS DECIMAL(38, 2)) AS total_cost
FROM (
    SELECT 'department' AS dimension, department AS value, billing_date, currency_code, total_cost FROM cost_detail
    UNION ALL SELECT 'user_name', user_name, billing_date, currency_code, total_cost FROM cost_detail
    UNION ALL SELECT 'cloud', cloud, billing_date, currency_code, total_cost FROM cost_detail
    UNION ALL SELECT 'warehouse_id', warehouse_id, billing_date, currency_code, total_cost FROM cost_detail
    UNION ALL SELECT 'account_id', account_id, billing_date, currency_code, total_cost FROM cost_detail
    UNION ALL SELECT 'all', '', billing_date, currency_code, total_cost FROM cost_detail
)
GROUP BY ALL
