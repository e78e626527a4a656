SELECT *, CAST(money_in - money_out AS DECIMAL(28, 2)) AS net_flow
FROM (
    SELECT user_id,
           CAST(coalesce(sum(transaction_amount) FILTER (l.dep_or_withdraw = 'dep'), 0) AS DECIMAL(28, 2)) AS money_in,
           CAST(coalesce(sum(transaction_amount) FILTER (l.dep_or_withdraw = 'credit'), 0) AS DECIMAL(28, 2))
               AS money_out
    FROM first_live_window LEFT JOIN listed l USING (transaction_type, dep_or_withdraw)
    GROUP BY user_id
)
