-- Cost rows of users with a department, with total cost.
SELECT u.organizational_entity_value AS department, c.billing_date,
       CAST(coalesce(c.dbu_cost, 0) + coalesce(c.cloud_cost, 0) AS DECIMAL(38, 2)) AS total_cost,
       c.account_id, c.warehouse_id, c.workspace_id, c.cloud, c.user_name, c.currency_code
FROM cost_agg_day c
JOIN user_directory_load u ON c.user_name = u.user_name AND u.organizational_entity_name = 'department'
