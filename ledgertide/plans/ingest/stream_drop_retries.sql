SELECT message_id, user_id, transaction_id, transaction_amount, transaction_type, dep_or_withdraw, event_timestamp
FROM live
QUALIFY (arrival_time - INTERVAL 2 DAY < lag(arrival_time) OVER (
    PARTITION BY user_id, transaction_id, transaction_amount, event_timestamp, transaction_type, dep_or_withdraw
    ORDER BY place)) IS NOT TRUE
