-- Each user's monthly DBU cost and the part from failed or cancelled statements.
SELECT user_name, user_id, CAST(date_trunc('month', billing_date) AS DATE) AS month, currency_code,
       sum(dbu_cost) AS total_dbu_cost,
       coalesce(sum(CASE WHEN execution_status IN ('FAILED', 'CANCELED') THEN dbu_cost ELSE 0e0 END), 0e0)
           AS failed_dbu_cost
FROM statement_costs
GROUP BY ALL
