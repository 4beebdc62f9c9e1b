-- One row per account: the smallest cleaned value of every column.
-- DuckDB dialect.
WITH cleaned AS (
    SELECT uuid,
           CASE WHEN created_at >= 100000000000 THEN created_at // 1000 WHEN created_at <> 0 THEN created_at END AS created_at,
           upper(trim(reg_platform, ' ')) AS reg_platform, status, lower(trim(email, ' ')) AS email,
           CASE WHEN regexp_full_match(mobile, '\+91[0-9]{10}|0[0-9]{10}') THEN right(mobile, 10) ELSE mobile END AS mobile
    FROM users
)
SELECT uuid, min(created_at) AS created_at, min(reg_platform) FILTER (reg_platform <> '') AS reg_platform,
       min(status) AS status, min(mobile) FILTER (mobile <> '') AS mobile, min(email) FILTER (email <> '') AS email,
       count(*) AS source_rows
FROM cleaned WHERE uuid IS NOT NULL GROUP BY uuid
