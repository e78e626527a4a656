SELECT transaction_amount, timestamp_str, user_id, transaction_id, transaction_type, dep_or_withdraw,
       event_timestamp, min(dt) AS dt, count(*) AS copies
FROM stored GROUP BY ALL
