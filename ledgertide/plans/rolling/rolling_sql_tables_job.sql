WITH peaks AS (
    SELECT user_id, message_id, window_start, window_end,
           CAST(last_2d_atm_credit_sum::DECIMAL(27, 2) + last_2d_check_credit_sum AS DECIMAL(28, 2)) AS outflow
    FROM ({{rolling_stream_job}})
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY outflow DESC NULLS LAST, message_id) = 1
),
archive AS (
    SELECT user_id, transaction_type, dep_or_withdraw, dt,
           CASE WHEN regexp_full_match(timestamp_str, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND timestamp_str >= '1970'
                THEN try_strptime(timestamp_str, '%Y-%m-%d %H:%M:%S') END AS event_timestamp
    FROM txn_archive
    UNION ALL
    SELECT user_id, transaction_type, dep_or_withdraw, strftime(arrival_time, '%Y-%m-%d'), event_timestamp FROM live
)
SELECT peaks.*, count(dt) AS archived_rows, min(dt) AS first_dt, max(dt) AS last_dt
FROM peaks LEFT JOIN archive
  ON archive.user_id = peaks.user_id AND event_timestamp BETWEEN window_start AND window_end
 AND transaction_type IN ('atm', 'check') AND dep_or_withdraw = 'credit'
GROUP BY ALL
