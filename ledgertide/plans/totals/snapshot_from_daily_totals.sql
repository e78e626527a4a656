SELECT user_id, TIMESTAMP '2024-03-12' AS window_start, TIMESTAMP '2024-03-14' AS window_end, {{snapshot_indicators}}
FROM pooled t
WHERE is_valid AND event_timestamp >= '2024-03-12' AND event_timestamp < '2024-03-14'
GROUP BY user_id
