WITH judged AS (
    SELECT *, epoch(max(event_timestamp) OVER (ORDER BY place)) - epoch(event_timestamp) AS disorder,
           (epoch_us(arrival_time) - epoch_us(event_timestamp)) / 1e6 AS delay
    FROM live
)
SELECT setting_name, count(message_id) AS valid_messages, count(*) FILTER (is_late) AS late_messages,
       count(DISTINCT user_id) FILTER (is_late) AS late_users,
       CAST(coalesce(sum(transaction_amount) FILTER (is_late), 0) AS DECIMAL(28, 2)) AS late_amount,
       count(*) FILTER (delay > state_ttl_days * 86400::BIGINT) AS beyond_ttl_messages
FROM (SELECT *, disorder > watermark_minutes * 60::BIGINT AS is_late FROM indicator_settings LEFT JOIN judged ON true)
GROUP BY setting_name
