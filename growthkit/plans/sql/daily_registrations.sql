-- New accounts per provider on the day before the report day and on the
-- report day, with growth, percentage and Total.  DuckDB dialect; the report
-- day is the UTC day of the newest settings load.
WITH params AS (
    SELECT datediff('day', DATE '1970-01-01', CAST(timezone('UTC', max(modified_at)) AS DATE)) * 86400 AS day_start
    FROM meta_snapshots
),
per_provider AS (
    SELECT u.reg_platform AS label,
           CAST(COUNT(DISTINCT CASE WHEN u.created_at >= p.day_start - 86400 AND u.created_at < p.day_start
                                    THEN u.uuid END) AS BIGINT) AS previous_value,
           CAST(COUNT(DISTINCT CASE WHEN u.created_at >= p.day_start AND u.created_at < p.day_start + 86400
                                    THEN u.uuid END) AS BIGINT) AS current_value
    FROM users u CROSS JOIN params p
    WHERE u.reg_platform IN ('BBNL', 'BSNL')
    GROUP BY u.reg_platform
),
with_total AS (
    SELECT * FROM per_provider
    UNION ALL
    SELECT 'Total', CAST(sum(previous_value) AS BIGINT), CAST(sum(current_value) AS BIGINT) FROM per_provider
)
SELECT label, previous_value, current_value, current_value - previous_value AS growth,
       CAST(sign(current_value - previous_value)
            * ((abs(current_value - previous_value) * 20000 + previous_value) // nullif(2 * previous_value, 0))
            / 100.0 AS DECIMAL(27, 2)) AS growth_pct
FROM with_total
