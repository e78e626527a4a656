SELECT message_id, arrival_time,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
            WHEN record IS NULL THEN 'not_a_record'
            WHEN user_id IS NULL THEN 'bad_user_id'
            WHEN transaction_id IS NULL THEN 'bad_transaction_id'
            WHEN transaction_amount IS NULL THEN 'bad_amount'
            ELSE 'bad_time' END AS reason,
       coalesce(octet_length(payload), 0) AS payload_bytes
FROM messages WHERE NOT is_valid
