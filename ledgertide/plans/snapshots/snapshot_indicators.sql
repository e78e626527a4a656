SELECT user_id, TIMESTAMP '2024-03-12' AS window_start, TIMESTAMP '2024-03-14' AS window_end, {{snapshot_indicators}}
FROM first_live_window t GROUP BY user_id
