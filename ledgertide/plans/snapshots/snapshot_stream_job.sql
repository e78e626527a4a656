SELECT user_id, tick - INTERVAL 2 DAY AS window_start, tick AS window_end, tick AS processing_time,
       {{snapshot_indicators}}, strftime(tick, '%Y-%m-%d') AS dt
FROM (SELECT DISTINCT time_bucket(INTERVAL 12 HOUR, arrival_time) + INTERVAL 12 HOUR AS tick FROM txn_messages)
JOIN pooled t ON arrival_time < tick AND event_timestamp BETWEEN tick - INTERVAL 2 DAY AND tick
GROUP BY user_id, tick
