WITH standing AS (
    SELECT *
    FROM (SELECT DISTINCT arrival_time::DATE + INTERVAL 1 DAY AS tick FROM txn_messages)
    JOIN (FROM latest_stored UNION ALL BY NAME FROM live) ON place IS NULL OR arrival_time < tick
    QUALIFY row_number() OVER (PARTITION BY tick, user_id, transaction_id ORDER BY place DESC NULLS LAST) = 1
)
SELECT user_id, tick - INTERVAL 2 DAY AS window_start, tick AS window_end, {{snapshot_indicators}}
FROM standing t WHERE event_timestamp BETWEEN tick - INTERVAL 2 DAY AND tick
GROUP BY user_id, tick
