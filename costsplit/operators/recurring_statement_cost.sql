-- Runs, users and cost per statement template: literals, spacing and letter case left out.
WITH a AS (SELECT *, regexp_replace(statement_text, '''[^'']*''', '?', 'g') AS t FROM statement_costs),
b AS (SELECT * EXCLUDE (t), regexp_replace(t, '\b[0-9]+\b', '?', 'g') AS t FROM a),
c AS (SELECT * EXCLUDE (t), trim(regexp_replace(t, '[ \t\r\n]+', ' ', 'g'), ' ') AS t FROM b),
d AS (SELECT * EXCLUDE (t), regexp_replace(t, '\?( ?, ?\?)+', '?', 'g') AS t FROM c)
SELECT translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS template, currency_code,
       count(*) AS runs, count(DISTINCT user_name) AS users, sum(coalesce(dbu_cost, 0e0) + coalesce(cloud_cost, 0e0)) AS total_cost
FROM d
GROUP BY ALL
