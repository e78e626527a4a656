SELECT user_id, transaction_id, transaction_amount, transaction_type, dep_or_withdraw, event_timestamp, dt, stored_rows
FROM latest_stored
