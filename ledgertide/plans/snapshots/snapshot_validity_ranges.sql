SELECT user_id, min(window_end) AS valid_from,
       nullif(max(window_end), TIMESTAMP '2024-03-13') + INTERVAL 6 HOUR AS valid_to, {{snapshot_names}}
FROM (
    SELECT *, window_end - INTERVAL 6 HOUR * row_number() OVER (
        PARTITION BY user_id, {{snapshot_names}} ORDER BY window_end) AS run
    FROM six_hourly_snapshots
)
GROUP BY user_id, run, {{snapshot_names}}
