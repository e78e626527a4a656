SELECT user_id, transaction_type, dep_or_withdraw, count(*) AS txn_count, count(transaction_amount) AS amount_count,
       CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(28, 2)) AS amount_sum, {{average}} AS amount_avg,
       coalesce(max(transaction_amount), 0) AS amount_max, coalesce(min(transaction_amount), 0) AS amount_min
FROM last_window t GROUP BY ALL
