-- Accounts of each provider and registration month that sign in during that month and later ones.
-- DuckDB dialect.
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', timezone('UTC', min(modified_at))),
                                  date_trunc('month', timezone('UTC', max(modified_at))), INTERVAL 1 MONTH))::DATE AS month
    FROM meta_snapshots
),
joined AS (
    SELECT reg_platform AS label, uuid, min(created_at) AS t FROM users
    WHERE reg_platform IN ('BBNL', 'BSNL') AND uuid IS NOT NULL GROUP BY ALL
),
cohorts AS (
    SELECT label, uuid, month AS cohort FROM joined JOIN months
    ON t >= epoch(month) AND t < epoch(month + INTERVAL 1 MONTH)
),
sizes AS (SELECT label, cohort, count(*) AS accounts FROM cohorts GROUP BY ALL),
signed_in AS (
    SELECT label, cohort, month, count(DISTINCT uuid) AS active
    FROM cohorts JOIN user_devices l ON l.user_id = uuid
    JOIN months ON l.created_at >= epoch(month) AND l.created_at < epoch(month + INTERVAL 1 MONTH) GROUP BY ALL
)
SELECT s.label, s.cohort, m.month, accounts, coalesce(active, 0) AS active,
       ((20000 * coalesce(active, 0) + accounts) // (2 * accounts) / 100)::DECIMAL(27, 2) AS retained_pct
FROM sizes s JOIN months m ON m.month >= s.cohort
LEFT JOIN signed_in a ON a.label = s.label AND a.cohort = s.cohort AND a.month = m.month
