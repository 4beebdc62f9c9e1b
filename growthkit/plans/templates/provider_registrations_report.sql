-- New accounts per provider on the day before :as_of and on :as_of.
-- Accounts are reduced to one row per day first, so each is counted once a day.
-- Inputs: {users}.  Parameters: :as_of (DATE), :providers (ARRAY<STRING>).
WITH days AS (
    SELECT DISTINCT reg_platform AS label, uuid,
           CASE floor(created_at / 86400) - unix_date(:as_of) WHEN -1 THEN 'before' WHEN 0 THEN 'on' END AS day
    FROM {users} WHERE array_contains(:providers, reg_platform)
),
counts AS (
    SELECT label, count_if(day = 'before' AND uuid IS NOT NULL) AS previous_value,
           count_if(day = 'on' AND uuid IS NOT NULL) AS current_value
    FROM days GROUP BY label
),
report AS (
    TABLE counts UNION ALL SELECT 'Total', sum(previous_value), sum(current_value) FROM counts
)
SELECT *, current_value - previous_value AS growth,
       CAST(round(try_divide((current_value - previous_value) * 100BD, CAST(previous_value AS DECIMAL(20, 0))), 2)
            AS DECIMAL(27, 2)) AS growth_pct
FROM report
