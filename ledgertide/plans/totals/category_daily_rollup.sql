SELECT CASE grouping(event_date, transaction_type, dep_or_withdraw)
            WHEN 0 THEN 'direction' WHEN 1 THEN 'type' WHEN 3 THEN 'day' ELSE 'total' END AS grain,
       event_date, transaction_type, dep_or_withdraw, count(*) AS txn_count, count(DISTINCT user_id) AS user_count,
       CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(28, 2)) AS amount_sum
FROM (
    SELECT user_id, transaction_amount, event_timestamp::DATE AS event_date,
           if(transaction_type IN ('atm', 'wire', 'check', 'plp'), transaction_type, 'other') AS transaction_type,
           if(dep_or_withdraw IN ('dep', 'credit'), dep_or_withdraw, 'other') AS dep_or_withdraw
    FROM pooled WHERE is_valid
)
GROUP BY ROLLUP (event_date, transaction_type, dep_or_withdraw)
