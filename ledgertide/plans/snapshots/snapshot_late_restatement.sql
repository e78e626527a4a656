WITH published AS (
    SELECT user_id, tick AS window_end, {{snapshot_indicators}}
    FROM generate_series(TIMESTAMP '2024-03-02', TIMESTAMP '2024-03-13', INTERVAL 1 DAY) ticks (tick)
    JOIN stored t ON dt < strftime(tick, '%Y-%m-%d') AND event_timestamp BETWEEN tick - INTERVAL 2 DAY AND tick
    GROUP BY user_id, tick
)
SELECT user_id, window_end, CASE WHEN before IS NULL THEN 'insert' ELSE 'update' END AS change_kind, {{snapshot_names}}
FROM six_hourly_snapshots
LEFT JOIN (SELECT user_id, window_end, [{{snapshot_names}}] AS before FROM published) USING (user_id, window_end)
WHERE hour(window_end) = 0 AND before IS DISTINCT FROM [{{snapshot_names}}]
