-- People (contact text mobile_email, NULL parts empty) by the number of
-- counted device platforms they have a link on.  DuckDB dialect.
WITH person_types AS (
    SELECT DISTINCT concat_ws('_', coalesce(u.mobile, ''), coalesce(u.email, '')) AS person, d.device_type
    FROM users u JOIN user_devices d ON d.user_id = u.uuid
    WHERE u.status = 0 AND d.device_type IN (1, 2, 3, 4, 5, 7, 8, 9, 10)
),
per_person AS (SELECT person, count(*) AS platforms FROM person_types GROUP BY person)
SELECT CAST(platforms AS INTEGER) AS platforms, CAST(count(*) AS BIGINT) AS people
FROM per_person GROUP BY platforms
