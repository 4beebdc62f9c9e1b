-- Rows of the account table breaking each report assumption, all eight
-- checks.  DuckDB dialect; the report day is the UTC day of the newest
-- settings load.
WITH params AS (
    SELECT (datediff('day', DATE '1970-01-01', CAST(timezone('UTC', max(modified_at)) AS DATE)) + 1) * 86400
           AS next_day_start
    FROM meta_snapshots
),
keyed AS (SELECT uuid, count(*) AS n FROM users WHERE uuid IS NOT NULL GROUP BY uuid),
counts AS (
    SELECT
        (SELECT count(*) FROM users WHERE uuid IS NULL) AS null_uuid,
        (SELECT coalesce(sum(n), 0) FROM keyed WHERE n > 1) AS repeated_uuid,
        (SELECT count(*) FROM users WHERE created_at IS NULL) AS null_created_at,
        (SELECT count(*) FROM users, params WHERE created_at >= next_day_start) AS created_after_as_of,
        (SELECT count(*) FROM users WHERE reg_platform IS NULL) AS null_reg_platform,
        (SELECT count(*) FROM users WHERE reg_platform IS NOT NULL AND reg_platform <> upper(trim(reg_platform)))
            AS untidy_reg_platform,
        (SELECT count(*) FROM users WHERE status IS NULL) AS null_status,
        (SELECT count(*) FROM users WHERE mobile IS NULL AND email IS NULL) AS no_contact
)
SELECT "check", CAST("rows" AS BIGINT) AS "rows"
FROM counts UNPIVOT ("rows" FOR "check" IN (null_uuid, repeated_uuid, null_created_at, created_after_as_of,
                                            null_reg_platform, untidy_reg_platform, null_status, no_contact))
