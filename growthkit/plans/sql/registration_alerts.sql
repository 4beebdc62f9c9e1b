-- Days whose new accounts differ from the 28 days before by more than three standard deviations.
-- DuckDB dialect.
WITH span AS (
    SELECT min(epoch_us(modified_at)) // 86400000000 AS lo, max(epoch_us(modified_at)) // 86400000000 AS hi FROM meta_snapshots
),
days AS (SELECT unnest(generate_series(lo - 28, hi)) AS d FROM span),
counts AS (
    SELECT p.reg_platform AS label, d, count(DISTINCT uuid) AS n
    FROM (SELECT DISTINCT reg_platform FROM users WHERE reg_platform IN ('BBNL', 'BSNL')) p CROSS JOIN days
    LEFT JOIN users u ON u.reg_platform = p.reg_platform AND floor(u.created_at / 86400) = d GROUP BY ALL
),
compared AS (
    SELECT a.label, a.d, a.n, avg(b.n) AS usual, stddev_pop(b.n) AS deviation
    FROM counts a JOIN counts b ON b.label = a.label AND b.d BETWEEN a.d - 28 AND a.d - 1 GROUP BY ALL
)
SELECT label, DATE '1970-01-01' + d::INTEGER AS day, n AS registrations, usual, deviation
FROM compared, span WHERE d >= lo AND abs(n - usual) > 3 * deviation + 1e-9
