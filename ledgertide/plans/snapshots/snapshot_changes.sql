WITH sides AS (
    SELECT user_id,
           any_value([{{snapshot_names}}]) FILTER (window_end = '2024-03-12 12:00:00') AS before,
           any_value([{{snapshot_names}}]) FILTER (window_end = '2024-03-13') AS after
    FROM six_hourly_snapshots GROUP BY user_id
)
SELECT user_id,
       CASE WHEN before IS NULL THEN 'entered' WHEN after IS NULL THEN 'left' ELSE 'changed' END AS change_kind,
       len([i FOR i IN range(1, 17)
            IF if(before IS NULL, 0, before[i]) IS DISTINCT FROM if(after IS NULL, 0, after[i])])::INT
           AS changed_indicators,
       {{snapshot_indicators}}
FROM sides LEFT JOIN last_window t USING (user_id)
WHERE before IS DISTINCT FROM after
GROUP BY user_id, before, after
