-- Number of departments over their cloud budget in the alert month.
SELECT CAST(count(*) FILTER (WHERE cloud_cost_over_budget) AS BIGINT) AS number_of_budget_violations
FROM budget_current_month
