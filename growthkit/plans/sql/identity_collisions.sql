-- Platform identities held by more than one distinct account among active
-- accounts' counted links.  DuckDB dialect.
WITH labels(device_type, label) AS (
    VALUES (1, 'Android'), (2, 'iOS'), (3, 'Website'), (4, 'Android TV'), (5, 'Fire TV Stick'),
           (7, 'Apple TV'), (8, 'LG'), (9, 'Samsung'), (10, 'Jio TV')
)
SELECT concat_ws('_', d.device_type, coalesce(u.mobile, ''), coalesce(u.email, '')) AS identity, l.label,
       CAST(count(DISTINCT u.uuid) AS BIGINT) AS accounts
FROM users u JOIN user_devices d ON d.user_id = u.uuid JOIN labels l ON l.device_type = d.device_type
WHERE u.status = 0
GROUP BY 1, 2
HAVING count(DISTINCT u.uuid) > 1
