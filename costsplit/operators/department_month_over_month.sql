-- Each department-month beside the previous calendar month.
SELECT m.department, m.month, m.currency_code, m.total_cost, p.total_cost AS previous_total_cost,
       CAST(m.total_cost - p.total_cost AS DECIMAL(38, 2)) AS change
FROM monthly_cost_by_department m
LEFT JOIN monthly_cost_by_department p
  ON m.department = p.department AND m.currency_code = p.currency_code
 AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
