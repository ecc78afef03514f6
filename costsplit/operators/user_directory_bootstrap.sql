-- Demo directory: each user of the cost table with one of three departments from an MD5 hash of the name.
SELECT user_name, min(user_id) AS user_id, user_name AS display_name,
       'department' AS organizational_entity_name,
       (['R&D', 'FE', 'PS'])[1 + (('0x' || substr(md5(user_name), 1, 8))::BIGINT % 3)]
           AS organizational_entity_value
FROM cost_agg_day
WHERE user_name IS NOT NULL
GROUP BY user_name
