-- New accounts per provider for every day the settings history covers,
-- each against the day before.  DuckDB dialect.
WITH span AS (
    SELECT CAST(timezone('UTC', min(modified_at)) AS DATE) AS lo, CAST(timezone('UTC', max(modified_at)) AS DATE) AS hi
    FROM meta_snapshots
),
providers AS (SELECT DISTINCT reg_platform AS label FROM users WHERE reg_platform IN ('BBNL', 'BSNL')),
days AS (SELECT CAST(d AS DATE) AS day FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS t(d)),
daily AS (
    SELECT reg_platform AS label, DATE '1970-01-01' + CAST(floor(created_at / 86400) AS INTEGER) AS day,
           count(DISTINCT uuid) AS n
    FROM users
    WHERE reg_platform IN ('BBNL', 'BSNL') AND uuid IS NOT NULL AND created_at IS NOT NULL
      AND created_at < 253402300800
    GROUP BY 1, 2
),
grid AS (
    SELECT p.label, d.day, CAST(coalesce(y.n, 0) AS BIGINT) AS previous_value,
           CAST(coalesce(t.n, 0) AS BIGINT) AS current_value
    FROM providers p CROSS JOIN days d
    LEFT JOIN daily t ON t.label = p.label AND t.day = d.day
    LEFT JOIN daily y ON y.label = p.label AND y.day = d.day - 1
)
SELECT label, day, previous_value, current_value, current_value - previous_value AS growth,
       CAST(sign(current_value - previous_value)
            * ((abs(current_value - previous_value) * 20000 + previous_value) // nullif(2 * previous_value, 0))
            / 100.0 AS DECIMAL(27, 2)) AS growth_pct
FROM grid
