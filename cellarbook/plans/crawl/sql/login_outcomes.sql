SELECT
    run_id,
    count(*) FILTER (is_attempt) AS attempts,
    count(*) FILTER (is_attempt AND NOT has_session) AS failed_attempts,
    bool_or(is_attempt AND has_session) AS signed_in,
    min(fetched_at) FILTER (is_attempt AND has_session) AS signed_in_at,
    count(*) AS fetches
FROM {{flagged_fetches}}
GROUP BY run_id
