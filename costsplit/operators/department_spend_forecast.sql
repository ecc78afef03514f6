-- Month-end forecast from a least-squares line over March 1-15 2025 (run of 2025-03-16).
WITH d AS (
    SELECT department, currency_code, day(billing_date) AS d, sum(total_cost) AS y
    FROM cost_detail
    WHERE billing_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-15'
    GROUP BY ALL
),
s AS (
    SELECT department, currency_code, CAST(sum(y) AS DECIMAL(38, 2)) AS month_to_date,
           sum(CAST(y AS DOUBLE)) AS sy, sum(CAST(y AS DOUBLE) * d) AS sdy
    FROM d GROUP BY ALL
),
f AS (SELECT *, (15e0 * sdy - 120e0 * sy) / 4200e0 AS slope FROM s)
SELECT department, currency_code, month_to_date, slope,
       CAST(month_to_date AS DOUBLE) + ((sy - slope * 120e0) / 15e0) * 16e0 + slope * 376e0 AS forecast_total
FROM f
