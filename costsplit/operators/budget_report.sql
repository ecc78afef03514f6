-- Monthly spend beside every budget in force on the month's first day.
SELECT s.department, s.month, s.currency_code, s.total_dbu_cost, b.dbu_cost_limit,
       s.total_cloud_cost, b.cloud_cost_limit,
       s.total_dbu_cost > b.dbu_cost_limit AS dbu_cost_over_budget,
       s.total_cloud_cost > b.cloud_cost_limit AS cloud_cost_over_budget
FROM department_monthly_spend s
JOIN budget_intervals b
  ON s.department = b.department AND s.currency_code = b.currency_code
 AND s.month BETWEEN b.effective_start_date AND b.effective_end_date
ORDER BY s.department, s.month
