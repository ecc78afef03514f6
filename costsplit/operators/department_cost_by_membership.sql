-- Monthly costs by the department each user belonged to at the end of each day.
WITH placed AS (
    SELECT c.*, coalesce(
        (SELECT max_by(struct_pack(d := h.department), h.valid_from) FROM user_department_history h
         WHERE h.user_name = c.user_name AND h.valid_from < timezone('UTC', CAST(c.billing_date + INTERVAL 1 DAY AS TIMESTAMP))),
        (SELECT min_by(struct_pack(d := h.department), h.valid_from) FROM user_department_history h WHERE h.user_name = c.user_name)
    ).d AS department
    FROM cost_agg_day c
)
SELECT coalesce(department, '') AS department, CAST(date_trunc('month', billing_date) AS DATE) AS month, currency_code,
       CAST(sum(coalesce(dbu_cost, 0)) AS DECIMAL(38, 2)) AS dbu_cost, CAST(sum(coalesce(cloud_cost, 0)) AS DECIMAL(38, 2)) AS cloud_cost
FROM placed
GROUP BY ALL
