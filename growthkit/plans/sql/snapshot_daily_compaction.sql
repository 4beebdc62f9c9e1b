-- One row per setting and UTC day: the value and time of the day's last
-- load and the number of loads.  DuckDB dialect.
WITH loads AS (
    SELECT meta_name, CAST(timezone('UTC', modified_at) AS DATE) AS day, meta_value, timezone('UTC', modified_at) AS t,
           row_number() OVER (PARTITION BY meta_name, CAST(timezone('UTC', modified_at) AS DATE)
                              ORDER BY modified_at DESC, meta_value DESC NULLS LAST) AS pos,
           count(*) OVER (PARTITION BY meta_name, CAST(timezone('UTC', modified_at) AS DATE)) AS n
    FROM meta_snapshots
)
SELECT meta_name, day, meta_value, t AS modified_at, CAST(n AS BIGINT) AS loads FROM loads WHERE pos = 1
