-- Total cost per department, user and currency with one column per month of the quarter.
SELECT department, user_name, currency_code,
       CAST(sum(total_cost) FILTER (WHERE billing_date >= DATE '2025-01-01' AND billing_date < DATE '2025-02-01')
            AS DECIMAL(38, 2)) AS m2025_01,
       CAST(sum(total_cost) FILTER (WHERE billing_date >= DATE '2025-02-01' AND billing_date < DATE '2025-03-01')
            AS DECIMAL(38, 2)) AS m2025_02,
       CAST(sum(total_cost) FILTER (WHERE billing_date >= DATE '2025-03-01' AND billing_date < DATE '2025-04-01')
            AS DECIMAL(38, 2)) AS m2025_03
FROM cost_detail
GROUP BY department, user_name, currency_code
ORDER BY department, user_name, currency_code
