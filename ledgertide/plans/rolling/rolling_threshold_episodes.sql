WITH sums AS (
    SELECT user_id, event_timestamp, sum(transaction_amount) OVER (
        PARTITION BY user_id ORDER BY event_timestamp RANGE INTERVAL 2 DAY PRECEDING) AS total
    FROM latest_stored WHERE transaction_type = 'atm' AND dep_or_withdraw = 'credit'
)
SELECT user_id, min(event_timestamp) AS episode_start, max(event_timestamp) AS episode_end, count(*) AS txn_count,
       CAST(max(total) AS DECIMAL(28, 2)) AS peak_sum
FROM (SELECT *, count(*) FILTER (total <= 1000) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS dips FROM sums)
WHERE total > 1000
GROUP BY user_id, dips
