-- Distinct people who signed in per platform: on a day, in 7 and in 30 days up to it.
-- DuckDB dialect.
WITH days AS (
    SELECT unnest(generate_series(min(epoch_us(modified_at)) // 86400000000, max(epoch_us(modified_at)) // 86400000000)) AS d
    FROM meta_snapshots
),
names(device_type, label) AS (
    VALUES (1, 'Android'), (2, 'iOS'), (3, 'Website'), (4, 'Android TV'), (5, 'Fire TV Stick'),
           (7, 'Apple TV'), (8, 'LG'), (9, 'Samsung'), (10, 'Jio TV')
),
signed_in AS (
    SELECT DISTINCT label, coalesce(mobile, '') || '_' || coalesce(email, '') AS person,
           floor(l.created_at / 86400)::BIGINT AS d
    FROM user_devices l JOIN names USING (device_type) JOIN users u ON u.uuid = l.user_id AND u.status = 0
),
seen AS (
    SELECT s.label, days.d, person, max(s.d) AS latest
    FROM signed_in s JOIN days ON s.d BETWEEN days.d - 29 AND days.d GROUP BY ALL
)
SELECT p.label, DATE '1970-01-01' + days.d::INTEGER AS day, count(*) FILTER (latest = days.d) AS daily,
       count(*) FILTER (latest > days.d - 7) AS weekly, count(latest) AS monthly
FROM (SELECT DISTINCT label FROM signed_in) p CROSS JOIN days LEFT JOIN seen ON seen.label = p.label AND seen.d = days.d
GROUP BY p.label, days.d
