WITH gaps AS (
    SELECT *, event_timestamp - INTERVAL 2 DAY > lag(event_timestamp) OVER (
        PARTITION BY user_id ORDER BY event_timestamp) AS opens
    FROM pooled WHERE is_valid
)
SELECT user_id, min(event_timestamp) AS spell_start, max(event_timestamp) AS last_event,
       max(event_timestamp) + INTERVAL 2 DAY AS visible_until, count(*) AS txn_count,
       CAST(sum(transaction_amount) AS DECIMAL(28, 2)) AS amount_sum
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS spell FROM gaps)
GROUP BY user_id, spell
