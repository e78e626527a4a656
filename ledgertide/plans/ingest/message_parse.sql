SELECT message_id, transaction_amount, timestamp_str, user_id, transaction_id, transaction_type, dep_or_withdraw,
       event_timestamp, coalesce(epoch_ms(event_timestamp), 0) AS event_millis
FROM messages
