-- Five most expensive users per department, month and currency.
WITH p AS (
    SELECT department, CAST(date_trunc('month', billing_date) AS DATE) AS month, currency_code, user_name,
           CAST(sum(total_cost) AS DECIMAL(38, 2)) AS total_cost
    FROM cost_detail GROUP BY ALL
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY department, month, currency_code
                                      ORDER BY total_cost DESC, user_name ASC) AS INTEGER) AS rank
    FROM p
)
SELECT department, month, currency_code, rank, user_name, total_cost FROM r WHERE rank <= 5
