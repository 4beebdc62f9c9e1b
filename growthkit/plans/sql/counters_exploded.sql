-- Every download counter load flattened to one row per key: load time, UTC
-- day, raw key, label and count (NULL for JSON null or unreadable values).
-- Documents that are not strict JSON objects give no rows.  DuckDB dialect.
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
)
SELECT timezone('UTC', modified_at) AS modified_at, CAST(timezone('UTC', modified_at) AS DATE) AS record_date,
       raw_key, replace(raw_key, '_', ' ') AS label,
       CASE WHEN regexp_full_match(raw_value, '-?[0-9]+') THEN TRY_CAST(raw_value AS BIGINT) END AS downloads
FROM entries
