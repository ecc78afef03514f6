-- Values of each filter dimension with the rows passing cloud AZURE and February 2025.
WITH d AS (
    SELECT *, cloud = 'AZURE' AND billing_date BETWEEN DATE '2025-02-01' AND DATE '2025-02-28' AS hit
    FROM cost_detail
),
e AS (
    SELECT 'department' AS dimension, department AS value, hit FROM d
    UNION ALL SELECT 'user_name', user_name, hit FROM d
    UNION ALL SELECT 'cloud', cloud, hit FROM d
    UNION ALL SELECT 'warehouse_id', warehouse_id, hit FROM d
    UNION ALL SELECT 'account_id', account_id, hit FROM d
)
SELECT dimension, value, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS matching_rows
FROM e WHERE value IS NOT NULL GROUP BY dimension, value
