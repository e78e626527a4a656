SELECT user_id, window_start, window_start + INTERVAL 2 DAY AS window_end, {{snapshot_indicators}}
FROM (SELECT *, unnest([event_timestamp::DATE, event_timestamp::DATE - 1])::TIMESTAMP AS window_start FROM live) t
GROUP BY user_id, window_start
