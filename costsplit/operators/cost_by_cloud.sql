SELECT cloud, currency_code, CAST(sum(total_cost) AS DECIMAL(38, 2)) AS total_cost FROM cost_detail GROUP BY ALL
