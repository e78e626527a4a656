SELECT user_id, transaction_id, transaction_amount, transaction_type, dep_or_withdraw, event_timestamp,
       message_id AS last_message_id, count(message_id) OVER (PARTITION BY user_id, transaction_id) AS live_writes
FROM (FROM latest_archived UNION ALL BY NAME FROM live)
QUALIFY row_number() OVER (PARTITION BY user_id, transaction_id ORDER BY place DESC NULLS LAST) = 1
