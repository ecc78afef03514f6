-- History of closed days before 2025-04-01 with billing day and warehouse id.
SELECT * EXCLUDE (compute), CAST(timezone('UTC', end_time) AS DATE) AS billing_date,
       compute.warehouse_id AS warehouse_id
FROM query_history
WHERE CAST(timezone('UTC', end_time) AS DATE) < DATE '2025-04-01'
