-- Platforms that accounts take up directly after one another.
-- DuckDB dialect.
WITH names(device_type, label) AS (
    VALUES (1, 'Android'), (2, 'iOS'), (3, 'Website'), (4, 'Android TV'), (5, 'Fire TV Stick'),
           (7, 'Apple TV'), (8, 'LG'), (9, 'Samsung'), (10, 'Jio TV')
),
begun AS (
    SELECT user_id, device_type, label, min(created_at) AS t FROM user_devices JOIN names USING (device_type)
    WHERE created_at IS NOT NULL AND user_id IN (SELECT uuid FROM users WHERE status = 0) GROUP BY ALL
),
steps AS (
    SELECT label AS to_label, lag(label) OVER w AS from_label, t - lag(t) OVER w AS seconds
    FROM begun WINDOW w AS (PARTITION BY user_id ORDER BY t, device_type)
)
SELECT from_label, to_label, count(*) AS accounts, avg(seconds) / 86400 AS mean_days FROM steps GROUP BY ALL
