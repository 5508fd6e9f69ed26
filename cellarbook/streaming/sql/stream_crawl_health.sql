SELECT
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS fetches,
    count(*) FILTER (http_status IS NULL OR http_status >= 400) AS errors,
    count(*) FILTER (is_attempt AND NOT has_session) AS failed_logins,
    count(*) FILTER (http_status = 200 AND contains(url, '/my-account/') AND NOT has_session) AS lost_sessions
FROM {{flagged_fetches}}
GROUP BY hour_start
