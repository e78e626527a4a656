SELECT user_id, m.transaction_id, transaction_type, dep_or_withdraw, m.event_timestamp, m.transaction_amount,
       count(*) AS baseline_count, {{average}} AS baseline_avg, max(t.transaction_amount) AS baseline_max
FROM (FROM latest_stored NATURAL JOIN listed) m
JOIN latest_stored t USING (user_id, transaction_type, dep_or_withdraw)
WHERE t.event_timestamp >= m.event_timestamp - INTERVAL 2 DAY AND t.event_timestamp < m.event_timestamp
GROUP BY ALL
HAVING count(*) >= 3 AND sum(t.transaction_amount) > 0
   AND any_value(m.transaction_amount) * count(*) > 3 * sum(t.transaction_amount)
