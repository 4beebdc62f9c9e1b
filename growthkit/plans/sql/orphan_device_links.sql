-- Device links whose account key matches no account (NULL included), per
-- key: links, distinct device codes and the latest link time.  DuckDB dialect.
SELECT d.user_id, CAST(count(*) AS BIGINT) AS links, CAST(count(DISTINCT d.device_type) AS BIGINT) AS device_types,
       max(d.created_at) AS last_linked
FROM user_devices d
WHERE d.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM users u WHERE u.uuid = d.user_id)
GROUP BY d.user_id
