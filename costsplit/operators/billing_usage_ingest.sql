-- Valid usage records, each distinct row once.
SELECT DISTINCT *
FROM billing_usage
WHERE record_id IS NOT NULL AND account_id IS NOT NULL AND workspace_id IS NOT NULL AND sku_name IS NOT NULL
  AND cloud IS NOT NULL AND usage_start_time IS NOT NULL AND usage_end_time IS NOT NULL
  AND usage_date IS NOT NULL AND usage_unit IS NOT NULL AND usage_quantity IS NOT NULL
