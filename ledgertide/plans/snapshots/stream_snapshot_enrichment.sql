SELECT message_id, user_id, m.transaction_id, m.transaction_amount, transaction_type, dep_or_withdraw,
       count(t.transaction_amount) > 0 AS has_baseline,
       TRY_CAST(coalesce(sum(t.transaction_amount), 0) AS DECIMAL(18, 2)) AS baseline_tot, {{average}} AS baseline_avg,
       coalesce(max(t.transaction_amount), 0) AS baseline_max, coalesce(min(t.transaction_amount), 0) AS baseline_min,
       coalesce(m.transaction_amount > max(t.transaction_amount), false) AS above_max
FROM live m
LEFT JOIN (FROM last_window NATURAL JOIN listed) t USING (user_id, transaction_type, dep_or_withdraw)
GROUP BY 1, 2, 3, 4, 5, 6
