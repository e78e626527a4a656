SELECT user_id, transaction_id,
       CASE WHEN count(DISTINCT version) = 1 THEN 'repeat'
            WHEN count(DISTINCT event_timestamp) = 1 THEN 'correction'
            ELSE 'other_time' END AS reuse_kind,
       count(*) AS row_count, count(DISTINCT version) AS version_count,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       CAST(max(transaction_amount)::DECIMAL(28, 2) - min(transaction_amount) AS DECIMAL(28, 2)) AS amount_spread
FROM (SELECT *, (transaction_amount, event_timestamp, transaction_type, dep_or_withdraw) AS version FROM pooled)
WHERE is_valid
GROUP BY user_id, transaction_id HAVING count(*) > 1
