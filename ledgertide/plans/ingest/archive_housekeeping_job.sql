WITH everything AS (
    SELECT * FROM txn_archive
    UNION ALL
    SELECT user_id, CAST(amount_text AS FLOAT), dep_or_withdraw, timestamp_str, transaction_id, transaction_type, text,
           strftime(arrival_time, '%Y-%m-%d')
    FROM live
)
SELECT user_id, transaction_amount, nullif(dep_or_withdraw, '') AS dep_or_withdraw,
       nullif(timestamp_str, '') AS timestamp_str, transaction_id, nullif(transaction_type, '') AS transaction_type,
       nullif(raw_json, '') AS raw_json, dt,
       if(dt < (SELECT strftime(max(arrival_time) - INTERVAL 2 DAY, '%Y-%m-%d') FROM txn_messages), 'cold', 'working')
           AS store
FROM everything
