SELECT user_id, newest - INTERVAL 2 DAY AS window_start, newest AS window_end, count(*) AS txn_count,
       {{rolling_indicators}}
FROM (SELECT *, max(event_timestamp) OVER (PARTITION BY user_id) AS newest FROM live WHERE replaced_at IS NULL) t
WHERE event_timestamp >= newest - INTERVAL 2 DAY
GROUP BY user_id, newest
