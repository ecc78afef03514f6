-- Monthly DBU and cloud spend per department and currency.
SELECT u.organizational_entity_value AS department, c.currency_code,
       CAST(date_trunc('month', c.billing_date) AS DATE) AS month,
       CAST(sum(c.dbu_cost) AS DECIMAL(38, 2)) AS total_dbu_cost,
       CAST(sum(c.cloud_cost) AS DECIMAL(38, 2)) AS total_cloud_cost
FROM cost_agg_day c
JOIN user_directory_load u ON c.user_name = u.user_name AND u.organizational_entity_name = 'department'
GROUP BY ALL
