-- Distinct identities per registration provider (as stored, NULL kept) and
-- device platform, over active accounts' counted links.  DuckDB dialect.
WITH labels(device_type, label) AS (
    VALUES (1, 'Android'), (2, 'iOS'), (3, 'Website'), (4, 'Android TV'), (5, 'Fire TV Stick'),
           (7, 'Apple TV'), (8, 'LG'), (9, 'Samsung'), (10, 'Jio TV')
)
SELECT u.reg_platform, l.label,
       CAST(count(DISTINCT concat_ws('_', d.device_type, coalesce(u.mobile, ''), coalesce(u.email, ''))) AS BIGINT)
           AS identities
FROM users u JOIN user_devices d ON d.user_id = u.uuid JOIN labels l ON l.device_type = d.device_type
WHERE u.status = 0
GROUP BY u.reg_platform, l.label
