SELECT user_id, TIMESTAMP '2024-03-06' AS window_start, TIMESTAMP '2024-03-13' AS window_end, {{weekly_indicators}}
FROM stored t WHERE user_id IS NOT NULL AND event_timestamp BETWEEN '2024-03-06' AND '2024-03-13'
GROUP BY user_id
