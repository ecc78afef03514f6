-- Valid infrastructure charges, each distinct row once.
SELECT DISTINCT *
FROM cloud_infra_cost
WHERE account_id IS NOT NULL AND cloud IS NOT NULL AND record_id IS NOT NULL AND cloud_account_id IS NOT NULL
  AND workspace_id IS NOT NULL AND usage_start_time IS NOT NULL AND usage_end_time IS NOT NULL
  AND usage_date IS NOT NULL AND cost IS NOT NULL AND currency_code IS NOT NULL
