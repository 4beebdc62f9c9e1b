-- People per device platform: those who had registered before :as_of, and all.
-- A person counts from the earliest registration that is linked to the platform.
-- Inputs: {users}, {user_devices}.  Parameter: :as_of (DATE).
WITH platforms AS (
    SELECT * FROM VALUES (1, 'Android'), (2, 'iOS'), (3, 'Website'), (4, 'Android TV'), (5, 'Fire TV Stick'),
                         (7, 'Apple TV'), (8, 'LG'), (9, 'Samsung'), (10, 'Jio TV') AS t(code, label)
),
accounts AS (
    SELECT uuid AS account, created_at, ifnull(mobile, '') || '_' || ifnull(email, '') AS person
    FROM {users} WHERE status = 0
),
people AS (
    SELECT label, person, min(created_at) AS since
    FROM (SELECT DISTINCT user_id AS account, device_type AS code FROM {user_devices})
         JOIN platforms USING (code) JOIN accounts USING (account)
    GROUP BY label, person
),
counts AS (
    SELECT label, count_if(since < unix_date(:as_of) * 86400) AS previous_value, count(*) AS current_value
    FROM people GROUP BY label
),
report AS (
    TABLE counts UNION ALL SELECT 'Total', sum(previous_value), sum(current_value) FROM counts
)
SELECT *, current_value - previous_value AS growth,
       CAST(round(try_divide((current_value - previous_value) * 100BD, CAST(previous_value AS DECIMAL(20, 0))), 2)
            AS DECIMAL(27, 2)) AS growth_pct
FROM report
