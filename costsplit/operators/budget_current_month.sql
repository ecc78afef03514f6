-- Budget report rows of the alert month of 2025-04-01 (March 2025).
SELECT * FROM budget_report WHERE month = DATE '2025-03-01' ORDER BY department
