SELECT transaction_type, dep_or_withdraw,
       row_number() OVER (category ORDER BY amount_sum DESC, user_id)::INT AS user_rank, user_id, amount_sum, txn_count,
       amount_sum::DOUBLE / nullif(sum(amount_sum) OVER category, 0)::DOUBLE AS category_share
FROM (
    SELECT transaction_type, dep_or_withdraw, user_id, CAST(sum(transaction_amount) AS DECIMAL(28, 2)) AS amount_sum,
           count(*) AS txn_count
    FROM last_window NATURAL JOIN listed WHERE transaction_amount IS NOT NULL GROUP BY ALL
)
WINDOW category AS (PARTITION BY transaction_type, dep_or_withdraw)
QUALIFY user_rank <= 100
