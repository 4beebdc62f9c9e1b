-- Every setting's value as last loaded by the end of the newest load day.
-- DuckDB dialect.
WITH params AS (
    SELECT CAST(CAST(timezone('UTC', max(modified_at)) AS DATE) + 1 AS TIMESTAMP) - INTERVAL 1 MICROSECOND AS at
    FROM meta_snapshots
),
ranked AS (
    SELECT meta_name, meta_value, timezone('UTC', modified_at) AS t,
           row_number() OVER (PARTITION BY meta_name ORDER BY modified_at DESC, meta_value DESC NULLS LAST) AS pos
    FROM meta_snapshots, params
    WHERE timezone('UTC', modified_at) <= params.at
)
SELECT meta_name, meta_value, t AS modified_at FROM ranked WHERE pos = 1
