SELECT transaction_type, dep_or_withdraw,
       CASE WHEN transaction_type IN ('atm', 'check') AND dep_or_withdraw IN ('dep', 'credit') THEN 'listed'
            WHEN regexp_full_match(transaction_type || dep_or_withdraw, '[ -~]*')
             AND regexp_full_match(transaction_type || '/' || dep_or_withdraw, '(?i) *(atm|check) */ *(dep|credit) *')
            THEN 'near_miss'
            ELSE 'unlisted' END AS coverage,
       count(*) AS txn_count, count(DISTINCT user_id) AS user_count,
       CAST(sum(transaction_amount) AS DECIMAL(28, 2)) AS amount_sum, count(*) / sum(count(*)) OVER () AS txn_share
FROM pooled WHERE is_valid
GROUP BY transaction_type, dep_or_withdraw
