-- Each user's department as validity intervals over successive exports.
WITH parsed AS (
    SELECT exported_at,
           lower(regexp_replace(json_extract_string(payload, '$.userPrincipalName'), '^\s+|\s+$', '', 'g')) AS k,
           regexp_replace(json_extract_string(payload, '$.onPremisesExtensionAttributes.extensionAttribute2'),
                          '^\s+|\s+$', '', 'g') AS department
    FROM directory_export
    WHERE json_valid(payload)
),
matched AS (
    SELECT u.user_name, p.exported_at, p.department
    FROM account_users u
    JOIN parsed p ON lower(regexp_replace(u.user_name, '^\s+|\s+$', '', 'g')) = p.k
),
per_export AS (
    SELECT user_name, exported_at, CASE WHEN department <> '' THEN department END AS department
    FROM (SELECT *, row_number() OVER (PARTITION BY user_name, exported_at
                                       ORDER BY department DESC NULLS LAST) AS rn
          FROM matched)
    WHERE rn = 1
),
flagged AS (
    SELECT *, row_number() OVER w = 1 OR (lag(department) OVER w IS DISTINCT FROM department) AS is_start
    FROM per_export
    WINDOW w AS (PARTITION BY user_name ORDER BY exported_at)
),
starts AS (SELECT user_name, department, exported_at FROM flagged WHERE is_start)
SELECT user_name, department, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY user_name ORDER BY exported_at) AS valid_to
FROM starts
