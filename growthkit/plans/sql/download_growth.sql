-- Download counters per platform: the highest count of the day before the
-- report day against the highest of the report day, with growth, percentage
-- and Total.  Documents that are not strict JSON objects and values that are
-- not counts are skipped (the lenient reading; on clean days it equals the
-- strict one).  DuckDB dialect; the report day is the UTC day of the newest
-- settings load.
WITH params AS (
    SELECT CAST(timezone('UTC', max(modified_at)) AS DATE) AS as_of FROM meta_snapshots
),
docs AS (
    SELECT CAST(timezone('UTC', s.modified_at) AS DATE) AS record_date, s.meta_value
    FROM meta_snapshots s CROSS JOIN params p
    WHERE s.meta_name = 'APP_DOWNLOADS'
      AND CAST(timezone('UTC', s.modified_at) AS DATE) BETWEEN p.as_of - 1 AND p.as_of
      AND json_valid(s.meta_value) AND json_type(s.meta_value) = 'OBJECT'
      AND len(json_keys(s.meta_value)) = len(list_distinct(json_keys(s.meta_value)))
),
entries AS (
    SELECT record_date, unnest(map_keys(m)) AS raw_key, unnest(map_values(m)) AS raw_value
    FROM (SELECT record_date, CAST(CAST(meta_value AS JSON) AS MAP(VARCHAR, VARCHAR)) AS m FROM docs)
),
counts AS (
    SELECT replace(raw_key, '_', ' ') AS label, record_date,
           CASE WHEN regexp_full_match(raw_value, '-?[0-9]+') THEN TRY_CAST(raw_value AS BIGINT) END AS downloads
    FROM entries
),
pivoted AS (
    SELECT c.label,
           CAST(coalesce(max(CASE WHEN c.record_date = p.as_of - 1 THEN c.downloads END), 0) AS BIGINT) AS previous_value,
           CAST(coalesce(max(CASE WHEN c.record_date = p.as_of THEN c.downloads END), 0) AS BIGINT) AS current_value
    FROM counts c CROSS JOIN params p
    GROUP BY c.label
),
kept AS (SELECT * FROM pivoted WHERE label NOT IN ('Roku', 'Vidaa')),
with_total AS (
    SELECT * FROM kept
    UNION ALL
    SELECT 'Total', CAST(sum(previous_value) AS BIGINT), CAST(sum(current_value) AS BIGINT) FROM kept
)
SELECT label, previous_value, current_value, current_value - previous_value AS growth,
       CAST(sign(current_value - previous_value)
            * ((abs(current_value - previous_value) * 20000 + previous_value) // nullif(2 * previous_value, 0))
            / 100.0 AS DECIMAL(27, 2)) AS growth_pct
FROM with_total
