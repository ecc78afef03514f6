-- Detail rows of department Data Platform on AZURE in February 2025.
SELECT * FROM cost_detail
WHERE department = 'Data Platform' AND cloud = 'AZURE'
  AND billing_date BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'
