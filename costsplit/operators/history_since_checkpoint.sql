-- Prepared history after the checkpoint of 2025-02-28 and before 2025-04-01.
SELECT * EXCLUDE (compute), CAST(timezone('UTC', end_time) AS DATE) AS billing_date,
       compute.warehouse_id AS warehouse_id
FROM query_history
WHERE CAST(timezone('UTC', end_time) AS DATE) < DATE '2025-04-01'
  AND CAST(timezone('UTC', end_time) AS DATE) > DATE '2025-02-28'
