-- The DBU and cloud alerts of the alert month.
SELECT 'dbu_cost' AS alert, CAST(count(*) FILTER (WHERE dbu_cost_over_budget) AS BIGINT) AS violations,
       count(*) FILTER (WHERE dbu_cost_over_budget) > 0 AS triggered
FROM budget_current_month
UNION ALL
SELECT 'cloud_cost', CAST(count(*) FILTER (WHERE cloud_cost_over_budget) AS BIGINT),
       count(*) FILTER (WHERE cloud_cost_over_budget) > 0
FROM budget_current_month
