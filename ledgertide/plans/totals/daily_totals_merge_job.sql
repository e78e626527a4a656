SELECT event_timestamp::DATE AS event_date, user_id, transaction_type, dep_or_withdraw, count(*) AS txn_count,
       CAST(sum(transaction_amount) AS DECIMAL(28, 2)) AS amount_sum,
       max(transaction_amount) AS amount_max, min(transaction_amount) AS amount_min
FROM pooled WHERE is_valid GROUP BY ALL
