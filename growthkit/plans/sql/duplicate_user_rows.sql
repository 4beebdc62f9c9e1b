-- Account keys with more than one row: rows and distinct versions over all
-- six columns, NULL equal to NULL.  DuckDB dialect.
SELECT uuid, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (uuid, created_at, reg_platform, status, mobile, email)) AS BIGINT) AS versions
FROM users
WHERE uuid IS NOT NULL
GROUP BY uuid
HAVING count(*) > 1
