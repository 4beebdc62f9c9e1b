-- Distinct contact identities per device platform by the UTC day of their
-- first sign-in there (earliest link time of any of their active accounts),
-- for every day the settings history covers.  DuckDB dialect.
WITH span AS (
    SELECT CAST(timezone('UTC', min(modified_at)) AS DATE) AS lo, CAST(timezone('UTC', max(modified_at)) AS DATE) AS hi
    FROM meta_snapshots
),
labels(device_type, label) AS (
    VALUES (1, 'Android'), (2, 'iOS'), (3, 'Website'), (4, 'Android TV'), (5, 'Fire TV Stick'),
           (7, 'Apple TV'), (8, 'LG'), (9, 'Samsung'), (10, 'Jio TV')
),
links AS (
    SELECT d.device_type, concat_ws('_', coalesce(u.mobile, ''), coalesce(u.email, '')) AS k, d.created_at
    FROM users u JOIN user_devices d ON d.user_id = u.uuid
    WHERE u.status = 0 AND d.device_type IN (1, 2, 3, 4, 5, 7, 8, 9, 10)
),
present AS (SELECT DISTINCT device_type FROM links),
first_seen AS (SELECT device_type, k, min(created_at) AS t FROM links WHERE created_at IS NOT NULL GROUP BY 1, 2),
days AS (SELECT CAST(d AS DATE) AS day FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(d)),
grid AS (
    SELECT l.label, d.day,
           CAST((SELECT count(*) FROM first_seen f WHERE f.device_type = p.device_type
                 AND f.t < datediff('day', DATE '1970-01-01', d.day) * 86400) AS BIGINT) AS previous_value,
           CAST((SELECT count(*) FROM first_seen f WHERE f.device_type = p.device_type
                 AND f.t < (datediff('day', DATE '1970-01-01', d.day) + 1) * 86400) AS BIGINT) AS current_value
    FROM present p JOIN labels l USING (device_type) CROSS JOIN days d
)
SELECT label, day, previous_value, current_value, current_value - previous_value AS growth,
       CAST(sign(current_value - previous_value)
            * ((abs(current_value - previous_value) * 20000 + previous_value) // nullif(2 * previous_value, 0))
            / 100.0 AS DECIMAL(27, 2)) AS growth_pct
FROM grid
