-- Each account user's department from the latest directory export naming them.
WITH parsed AS (
    SELECT exported_at,
           lower(regexp_replace(json_extract_string(payload, '$.userPrincipalName'), '^\s+|\s+$', '', 'g')) AS k,
           regexp_replace(json_extract_string(payload, '$.onPremisesExtensionAttributes.extensionAttribute2'),
                          '^\s+|\s+$', '', 'g') AS department
    FROM directory_export
    WHERE json_valid(payload)
),
matched AS (
    SELECT u.user_name, u.user_id, u.display_name, p.exported_at, p.department
    FROM account_users u
    JOIN parsed p ON lower(regexp_replace(u.user_name, '^\s+|\s+$', '', 'g')) = p.k
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_name
                                 ORDER BY exported_at DESC, department DESC NULLS LAST) AS rn
    FROM matched
)
SELECT user_name, user_id, regexp_replace(display_name, '^\s+|\s+$', '', 'g') AS display_name,
       'department' AS organizational_entity_name, department AS organizational_entity_value
FROM ranked
WHERE rn = 1 AND department IS NOT NULL AND department <> ''
