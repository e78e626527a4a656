SELECT transaction_amount, nullif(timestamp_str, '') AS timestamp_str, user_id, transaction_id,
       nullif(transaction_type, '') AS transaction_type, nullif(dep_or_withdraw, '') AS dep_or_withdraw,
       event_timestamp, coalesce(dt, strftime(arrival_time, '%Y-%m-%d')) AS dt
FROM (FROM stored UNION ALL BY NAME FROM live)
