-- Days of the span the settings history covers with no download counter
-- load, with the latest counter load before each.  DuckDB dialect.
WITH span AS (
    SELECT CAST(timezone('UTC', min(modified_at)) AS DATE) AS lo, CAST(timezone('UTC', max(modified_at)) AS DATE) AS hi
    FROM meta_snapshots
),
loads AS (
    SELECT CAST(timezone('UTC', modified_at) AS DATE) AS day, timezone('UTC', modified_at) AS t
    FROM meta_snapshots WHERE meta_name = 'APP_DOWNLOADS'
),
days AS (SELECT CAST(d AS DATE) AS day FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(d))
SELECT d.day, (SELECT max(l.t) FROM loads l WHERE l.day < d.day) AS previous_load
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM loads l WHERE l.day = d.day)
