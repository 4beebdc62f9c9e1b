-- Most distinct devices of each account within 30 days, by comparing each sign-in with those after it.
-- DuckDB dialect.
WITH signed_in AS (
    SELECT DISTINCT user_id, device_id, created_at AS t FROM user_devices
    WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND created_at IS NOT NULL
),
starts AS (SELECT DISTINCT user_id, t FROM signed_in),
spans AS (
    SELECT s.user_id, s.t, count(DISTINCT l.device_id) AS found
    FROM starts s JOIN signed_in l ON l.user_id = s.user_id AND l.t >= s.t AND l.t < s.t + 30 * 86400 GROUP BY ALL
),
totals AS (SELECT user_id, count(DISTINCT device_id) AS devices FROM signed_in GROUP BY ALL)
SELECT user_id, devices, max(found) AS peak_devices, arg_max(t, (found, -t)) AS peak_from
FROM spans JOIN totals USING (user_id) GROUP BY ALL
