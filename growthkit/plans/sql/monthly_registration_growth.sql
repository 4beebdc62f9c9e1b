-- New accounts per provider per calendar month of the span the settings
-- history covers, each against the month before.  DuckDB dialect.
WITH span AS (
    SELECT date_trunc('month', CAST(timezone('UTC', min(modified_at)) AS DATE)) AS lo,
           date_trunc('month', CAST(timezone('UTC', max(modified_at)) AS DATE)) AS hi
    FROM meta_snapshots
),
providers AS (SELECT DISTINCT reg_platform AS label FROM users WHERE reg_platform IN ('BBNL', 'BSNL')),
months AS (SELECT CAST(m AS DATE) AS month FROM span, generate_series(span.lo, span.hi, INTERVAL 1 MONTH) AS t(m)),
monthly AS (
    SELECT reg_platform AS label,
           CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(created_at / 86400) AS INTEGER)) AS DATE) AS month,
           count(DISTINCT uuid) AS n
    FROM users
    WHERE reg_platform IN ('BBNL', 'BSNL') AND uuid IS NOT NULL AND created_at IS NOT NULL
      AND created_at < 253402300800
    GROUP BY 1, 2
),
grid AS (
    SELECT p.label, m.month, CAST(coalesce(y.n, 0) AS BIGINT) AS previous_value,
           CAST(coalesce(t.n, 0) AS BIGINT) AS current_value
    FROM providers p CROSS JOIN months m
    LEFT JOIN monthly t ON t.label = p.label AND t.month = m.month
    LEFT JOIN monthly y ON y.label = p.label AND y.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
)
SELECT label, month, previous_value, current_value, current_value - previous_value AS growth,
       CAST(sign(current_value - previous_value)
            * ((abs(current_value - previous_value) * 20000 + previous_value) // nullif(2 * previous_value, 0))
            / 100.0 AS DECIMAL(27, 2)) AS growth_pct
FROM grid
