-- Latest billing day among the cost rows after the checkpoint of 2025-02-28.
SELECT max(billing_date) AS latest_billing_date
FROM cost_agg_day
WHERE billing_date > DATE '2025-02-28'
