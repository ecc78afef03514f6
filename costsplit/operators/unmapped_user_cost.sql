-- Cost of users without a department.
SELECT c.user_name, c.user_id, c.currency_code,
       CAST(sum(c.dbu_cost) AS DECIMAL(38, 2)) AS dbu_cost, CAST(sum(c.cloud_cost) AS DECIMAL(38, 2)) AS cloud_cost,
       CAST(count(DISTINCT c.billing_date) AS BIGINT) AS days
FROM cost_agg_day c
WHERE c.user_name NOT IN (SELECT user_name FROM user_directory_load
                          WHERE organizational_entity_name = 'department' AND user_name IS NOT NULL)
GROUP BY ALL
