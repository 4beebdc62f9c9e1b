-- Each load whose value differs from the setting's previous load (NULL
-- equals NULL), and each setting's first load.  DuckDB dialect.
WITH loads AS (SELECT DISTINCT meta_name, modified_at, meta_value FROM meta_snapshots),
ordered AS (
    SELECT meta_name, modified_at, meta_value,
           lag(meta_value) OVER (PARTITION BY meta_name ORDER BY modified_at) AS previous_value,
           row_number() OVER (PARTITION BY meta_name ORDER BY modified_at) AS pos
    FROM loads
)
SELECT meta_name, timezone('UTC', modified_at) AS modified_at, meta_value, previous_value
FROM ordered
WHERE pos = 1 OR meta_value IS DISTINCT FROM previous_value
