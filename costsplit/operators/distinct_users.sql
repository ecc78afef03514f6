SELECT CAST(count(DISTINCT user_name) AS BIGINT) AS distinct_users FROM cost_detail
