-- Cells, row totals, column totals and grand total of the pivot, per currency.
WITH b AS (
    SELECT department, user_name, CAST(date_trunc('month', billing_date) AS DATE) AS month, currency_code, total_cost
    FROM cost_detail
)
SELECT 'cell' AS level, department, user_name, month, currency_code,
       CAST(sum(total_cost) AS DECIMAL(38, 2)) AS total_cost
FROM b GROUP BY department, user_name, month, currency_code
UNION ALL
SELECT 'row_total', department, user_name, CAST(NULL AS DATE), currency_code, CAST(sum(total_cost) AS DECIMAL(38, 2))
FROM b GROUP BY department, user_name, currency_code
UNION ALL
SELECT 'column_total', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), month, currency_code,
       CAST(sum(total_cost) AS DECIMAL(38, 2))
FROM b GROUP BY month, currency_code
UNION ALL
SELECT 'grand_total', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS DATE), currency_code,
       CAST(sum(total_cost) AS DECIMAL(38, 2))
FROM b GROUP BY currency_code
