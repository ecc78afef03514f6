-- Violations of the owned tables' declared constraints, one row per rule.
SELECT 'user_info_not_null' AS rule, CAST(count(*) FILTER (
           WHERE user_name IS NULL OR user_id IS NULL OR display_name IS NULL
              OR organizational_entity_name IS NULL OR organizational_entity_value IS NULL) AS BIGINT) AS violations
FROM user_directory_load
UNION ALL
SELECT 'cost_agg_day_not_null', CAST(count(*) FILTER (
           WHERE user_name IS NULL OR user_id IS NULL OR cloud IS NULL OR billing_date IS NULL OR account_id IS NULL
              OR warehouse_id IS NULL OR workspace_id IS NULL OR currency_code IS NULL) AS BIGINT)
FROM cost_agg_day
UNION ALL
SELECT 'budget_not_null', CAST(count(*) FILTER (
           WHERE organizational_entity_name IS NULL OR organizational_entity_value IS NULL OR dbu_cost_limit IS NULL
              OR cloud_cost_limit IS NULL OR currency_code IS NULL OR effective_start_date IS NULL) AS BIGINT)
FROM budget_load
UNION ALL
SELECT 'user_info_pk', CAST(count(*) AS BIGINT)
FROM (SELECT user_name FROM user_directory_load GROUP BY user_name HAVING count(*) > 1)
UNION ALL
SELECT 'cost_agg_day_pk', CAST(count(*) AS BIGINT)
FROM (SELECT 1 FROM cost_agg_day
      GROUP BY user_name, cloud, billing_date, account_id, warehouse_id, workspace_id, currency_code
      HAVING count(*) > 1)
UNION ALL
SELECT 'budget_pk', CAST(count(*) AS BIGINT)
FROM (SELECT 1 FROM budget_load
      GROUP BY organizational_entity_name, organizational_entity_value, effective_start_date HAVING count(*) > 1)
UNION ALL
SELECT 'cost_agg_day_user_fk', CAST(count(*) AS BIGINT)
FROM cost_agg_day c
WHERE NOT EXISTS (SELECT 1 FROM user_directory_load u WHERE u.user_name = c.user_name)
UNION ALL
SELECT 'budget_entity_fk', CAST(count(*) AS BIGINT)
FROM budget_load b
WHERE NOT EXISTS (SELECT 1 FROM user_directory_load u
                  WHERE u.organizational_entity_name = b.organizational_entity_name
                    AND u.organizational_entity_value = b.organizational_entity_value)
