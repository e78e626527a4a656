SELECT message_id, user_id, transaction_id, event_timestamp,
       CAST(transaction_amount * sign AS DECIMAL(18, 2)) AS balance_change
FROM live LEFT JOIN (VALUES ('dep', 1), ('credit', -1)) signs (dep_or_withdraw, sign) USING (dep_or_withdraw)
