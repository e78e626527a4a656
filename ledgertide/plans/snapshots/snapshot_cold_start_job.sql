WITH seen AS (FROM messages WHERE arrival_time >= '2024-03-14')
SELECT user_id, tick - INTERVAL 2 DAY AS window_start, tick AS window_end, {{snapshot_indicators}}
FROM (SELECT DISTINCT arrival_time::DATE + INTERVAL 1 DAY AS tick FROM seen)
JOIN seen t ON is_valid AND arrival_time < tick AND event_timestamp BETWEEN tick - INTERVAL 2 DAY AND tick
GROUP BY user_id, tick
