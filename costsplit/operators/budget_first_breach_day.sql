-- First day month-to-date spend exceeded each limit, per budget report row.
WITH d AS (
    SELECT u.organizational_entity_value AS department, c.currency_code,
           CAST(date_trunc('month', c.billing_date) AS DATE) AS month, c.billing_date,
           sum(c.dbu_cost) AS d_dbu, sum(c.cloud_cost) AS d_cloud
    FROM cost_agg_day c
    JOIN user_directory_load u ON c.user_name = u.user_name AND u.organizational_entity_name = 'department'
    GROUP BY ALL
),
cum AS (
    SELECT *, sum(d_dbu) OVER w AS mtd_dbu, sum(d_cloud) OVER w AS mtd_cloud
    FROM d
    WINDOW w AS (PARTITION BY department, currency_code, month ORDER BY billing_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT r.department, r.month, r.currency_code, r.dbu_cost_limit, r.cloud_cost_limit,
       (SELECT min(c.billing_date) FROM cum c
         WHERE c.department = r.department AND c.currency_code = r.currency_code AND c.month = r.month
           AND c.mtd_dbu > r.dbu_cost_limit) AS first_dbu_breach,
       (SELECT min(c.billing_date) FROM cum c
         WHERE c.department = r.department AND c.currency_code = r.currency_code AND c.month = r.month
           AND c.mtd_cloud > r.cloud_cost_limit) AS first_cloud_breach
FROM budget_report r
