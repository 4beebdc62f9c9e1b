-- Highest download count per platform for every day the settings history
-- covers against the day before, skipping documents that are not strict JSON
-- objects and values that are not counts.  DuckDB dialect.
WITH span AS (
    SELECT CAST(timezone('UTC', min(modified_at)) AS DATE) AS lo, CAST(timezone('UTC', max(modified_at)) AS DATE) AS hi
    FROM meta_snapshots
),
docs AS (
    SELECT CAST(timezone('UTC', s.modified_at) AS DATE) AS day, s.meta_value
    FROM meta_snapshots s
    WHERE s.meta_name = 'APP_DOWNLOADS'
      AND json_valid(s.meta_value) AND json_type(s.meta_value) = 'OBJECT'
      AND len(json_keys(s.meta_value)) = len(list_distinct(json_keys(s.meta_value)))
),
entries AS (
    SELECT day, unnest(map_keys(m)) AS raw_key, unnest(map_values(m)) AS raw_value
    FROM (SELECT day, CAST(CAST(meta_value AS JSON) AS MAP(VARCHAR, VARCHAR)) AS m FROM docs)
),
daily AS (
    SELECT replace(raw_key, '_', ' ') AS label, day,
           max(CASE WHEN regexp_full_match(raw_value, '-?[0-9]+') THEN TRY_CAST(raw_value AS BIGINT) END) AS top
    FROM entries GROUP BY 1, 2
),
kept AS (SELECT * FROM daily WHERE label NOT IN ('Roku', 'Vidaa')),
candidates AS (
    SELECT DISTINCT c.label, c.day
    FROM (SELECT label, day FROM kept UNION ALL SELECT label, day + 1 FROM kept) AS c, span
    WHERE c.day BETWEEN span.lo AND span.hi
),
grid AS (
    SELECT c.label, c.day, CAST(coalesce(y.top, 0) AS BIGINT) AS previous_value,
           CAST(coalesce(t.top, 0) AS BIGINT) AS current_value
    FROM candidates c
    LEFT JOIN kept t ON t.label = c.label AND t.day = c.day
    LEFT JOIN kept y ON y.label = c.label AND y.day = c.day - 1
)
SELECT label, day, previous_value, current_value, current_value - previous_value AS growth,
       CAST(sign(current_value - previous_value)
            * ((abs(current_value - previous_value) * 20000 + previous_value) // nullif(2 * previous_value, 0))
            / 100.0 AS DECIMAL(27, 2)) AS growth_pct
FROM grid
