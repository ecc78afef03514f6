-- Distinct users of the last 7 and 28 days per filter value and day.
WITH active AS (
    SELECT DISTINCT dimension, value, billing_date, user_name
    FROM (SELECT 'department' AS dimension, department AS value, billing_date, user_name FROM cost_detail
          UNION ALL SELECT 'cloud', cloud, billing_date, user_name FROM cost_detail
          UNION ALL SELECT 'warehouse_id', warehouse_id, billing_date, user_name FROM cost_detail
          UNION ALL SELECT 'account_id', account_id, billing_date, user_name FROM cost_detail
          UNION ALL SELECT 'all', '', billing_date, user_name FROM cost_detail)
),
days AS (
    SELECT dimension, value, CAST(unnest(generate_series(min(billing_date), DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS day
    FROM active GROUP BY dimension, value
)
SELECT d.dimension, d.value, d.day,
       count(DISTINCT CASE WHEN a.billing_date > d.day - 7 THEN a.user_name END) AS users_7d, count(DISTINCT a.user_name) AS users_28d
FROM days d
LEFT JOIN active a ON a.dimension = d.dimension AND a.value = d.value AND a.billing_date <= d.day AND a.billing_date > d.day - 28
GROUP BY d.dimension, d.value, d.day
