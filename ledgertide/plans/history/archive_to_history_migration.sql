SELECT transaction_amount, timestamp_str, user_id, transaction_id, nullif(transaction_type, '') AS transaction_type,
       nullif(dep_or_withdraw, '') AS dep_or_withdraw, event_timestamp, dt
FROM archived
