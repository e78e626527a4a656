WITH days AS (
    SELECT user_id, event_timestamp::DATE AS event_date, count(*) AS day_txn_count,
           max(event_timestamp) - INTERVAL 2 DAY AS window_start, max(event_timestamp) AS window_end
    FROM latest_stored GROUP BY ALL
)
SELECT days.*, {{rolling_indicators}}
FROM days JOIN latest_stored t ON t.user_id = days.user_id AND t.event_timestamp BETWEEN window_start AND window_end
GROUP BY ALL
