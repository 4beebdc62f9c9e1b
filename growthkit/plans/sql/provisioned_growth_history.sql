-- Cumulative accounts per provider at the end of every day the settings
-- history covers, each against the day before.  DuckDB dialect.
WITH span AS (
    SELECT CAST(timezone('UTC', min(modified_at)) AS DATE) AS lo, CAST(timezone('UTC', max(modified_at)) AS DATE) AS hi
    FROM meta_snapshots
),
providers AS (SELECT DISTINCT reg_platform AS label FROM users WHERE reg_platform IN ('BBNL', 'BSNL')),
days AS (SELECT CAST(d AS DATE) AS day FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS t(d)),
first_seen AS (
    SELECT reg_platform AS label, uuid, min(created_at) AS t
    FROM users
    WHERE reg_platform IN ('BBNL', 'BSNL') AND uuid IS NOT NULL AND created_at IS NOT NULL
    GROUP BY 1, 2
),
grid AS (
    SELECT p.label, d.day,
           CAST((SELECT count(*) FROM first_seen f WHERE f.label = p.label
                 AND f.t < datediff('day', DATE '1970-01-01', d.day) * 86400) AS BIGINT) AS previous_value,
           CAST((SELECT count(*) FROM first_seen f WHERE f.label = p.label
                 AND f.t < (datediff('day', DATE '1970-01-01', d.day) + 1) * 86400) AS BIGINT) AS current_value
    FROM providers p CROSS JOIN days d
)
SELECT label, day, previous_value, current_value, current_value - previous_value AS growth,
       CAST(sign(current_value - previous_value)
            * ((abs(current_value - previous_value) * 20000 + previous_value) // nullif(2 * previous_value, 0))
            / 100.0 AS DECIMAL(27, 2)) AS growth_pct
FROM grid
