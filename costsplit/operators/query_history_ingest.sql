-- Valid history rows, each distinct row once, with billing day.
SELECT DISTINCT *, CAST(timezone('UTC', end_time) AS DATE) AS billing_date
FROM query_history
WHERE account_id IS NOT NULL AND workspace_id IS NOT NULL AND statement_id IS NOT NULL
  AND executed_by IS NOT NULL AND session_id IS NOT NULL AND execution_status IS NOT NULL
  AND executed_by_user_id IS NOT NULL AND statement_text IS NOT NULL AND end_time IS NOT NULL
