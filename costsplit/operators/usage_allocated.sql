-- The cost rows without infrastructure cost.
SELECT user_name, user_id, cloud, billing_date, account_id, warehouse_id, workspace_id, dbu, dbu_cost,
       currency_code, dbu_contribution_percent
FROM cost_agg_day
