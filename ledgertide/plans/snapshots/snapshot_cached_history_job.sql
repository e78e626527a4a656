SELECT user_id, tick - INTERVAL 2 DAY AS window_start, tick AS window_end, {{snapshot_indicators}}
FROM (SELECT DISTINCT arrival_time::DATE + INTERVAL 1 DAY AS tick FROM live)
JOIN pooled t ON arrival_time < tick AND event_timestamp BETWEEN tick - INTERVAL 2 DAY AND tick
WHERE origin = 'history'
   OR arrival_time >= tick - INTERVAL 1 DAY
   OR (tick > '2024-03-15' AND arrival_time < '2024-03-15')
GROUP BY user_id, tick
