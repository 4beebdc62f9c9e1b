-- Validity intervals of each setting's value: runs of consecutive loads with
-- an unchanged value (NULL equals NULL), with the start of the next run and
-- the number of history rows in the run.  DuckDB dialect.
WITH loads AS (
    SELECT meta_name, modified_at, meta_value, count(*) AS n FROM meta_snapshots GROUP BY meta_name, modified_at, meta_value
),
flagged AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 OR meta_value IS DISTINCT FROM lag(meta_value) OVER w THEN 1 ELSE 0 END
              AS starts
    FROM loads WINDOW w AS (PARTITION BY meta_name ORDER BY modified_at)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY meta_name ORDER BY modified_at ROWS UNBOUNDED PRECEDING) AS run
    FROM flagged
),
runs AS (
    SELECT meta_name, run, min(modified_at) AS valid_from, sum(n) AS loads, max(meta_value) AS meta_value
    FROM numbered GROUP BY meta_name, run
)
SELECT meta_name, meta_value, timezone('UTC', valid_from) AS valid_from,
       timezone('UTC', lead(valid_from) OVER (PARTITION BY meta_name ORDER BY valid_from)) AS valid_to,
       CAST(loads AS BIGINT) AS loads
FROM runs
