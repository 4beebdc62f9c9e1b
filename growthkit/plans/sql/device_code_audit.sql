-- Per device code (NULL included): label, whether the platform report counts
-- it, links, distinct accounts and links whose account exists.  DuckDB dialect.
WITH labels(device_type, label) AS (
    VALUES (1, 'Android'), (2, 'iOS'), (3, 'Website'), (4, 'Android TV'), (5, 'Fire TV Stick'),
           (7, 'Apple TV'), (8, 'LG'), (9, 'Samsung'), (10, 'Jio TV')
),
known AS (SELECT DISTINCT uuid FROM users WHERE uuid IS NOT NULL)
SELECT d.device_type, l.label, coalesce(d.device_type IN (1, 2, 3, 4, 5, 7, 8, 9, 10), false) AS counted,
       CAST(count(*) AS BIGINT) AS links, CAST(count(DISTINCT d.user_id) AS BIGINT) AS accounts,
       CAST(count(k.uuid) AS BIGINT) AS matched_links
FROM user_devices d
LEFT JOIN labels l ON l.device_type = d.device_type
LEFT JOIN known k ON k.uuid = d.user_id
GROUP BY d.device_type, l.label
