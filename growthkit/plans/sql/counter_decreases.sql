-- Platform labels whose highest daily download count is lower than on the
-- day before.  DuckDB dialect.
WITH docs AS (
    SELECT modified_at, meta_value
    FROM meta_snapshots
    WHERE meta_name = 'APP_DOWNLOADS'
      AND json_valid(meta_value) AND json_type(meta_value) = 'OBJECT'
      AND len(json_keys(meta_value)) = len(list_distinct(json_keys(meta_value)))
),
entries AS (
    SELECT modified_at, unnest(map_keys(m)) AS raw_key, unnest(map_values(m)) AS raw_value
    FROM (SELECT modified_at, CAST(CAST(meta_value AS JSON) AS MAP(VARCHAR, VARCHAR)) AS m FROM docs)
),
daily AS (
    SELECT replace(raw_key, '_', ' ') AS label, CAST(timezone('UTC', modified_at) AS DATE) AS day,
           max(CASE WHEN regexp_full_match(raw_value, '-?[0-9]+') THEN TRY_CAST(raw_value AS BIGINT) END) AS v
    FROM entries GROUP BY 1, 2
)
SELECT t.label, t.day, y.v AS previous_value, t.v AS current_value
FROM daily t JOIN daily y ON y.label = t.label AND y.day = t.day - 1
WHERE t.v < y.v
