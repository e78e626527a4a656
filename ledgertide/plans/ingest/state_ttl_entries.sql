SELECT user_id, transaction_id, transaction_amount, transaction_type, dep_or_withdraw, event_timestamp,
       arrival_time AS written_at, arrival_time + INTERVAL 2 DAY AS expires_at
FROM live
WHERE replaced_at IS NULL AND expires_at > (SELECT max(arrival_time) FROM txn_messages)
