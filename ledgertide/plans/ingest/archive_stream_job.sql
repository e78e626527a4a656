SELECT user_id, CAST(amount_text AS FLOAT) AS transaction_amount, nullif(dep_or_withdraw, '') AS dep_or_withdraw,
       timestamp_str, transaction_id, nullif(transaction_type, '') AS transaction_type, text AS raw_json,
       strftime(arrival_time, '%Y-%m-%d') AS dt
FROM live
