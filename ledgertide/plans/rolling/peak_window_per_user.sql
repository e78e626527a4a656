SELECT * FROM (
    SELECT user_id, transaction_type, dep_or_withdraw, event_timestamp - INTERVAL 2 DAY AS window_start,
           event_timestamp AS window_end, CAST(sum(transaction_amount) OVER two_days AS DECIMAL(28, 2)) AS peak_sum,
           count(*) OVER two_days AS txn_count
    FROM latest_stored NATURAL JOIN listed
    WINDOW two_days AS (
        PARTITION BY user_id, transaction_type, dep_or_withdraw ORDER BY event_timestamp RANGE INTERVAL 2 DAY PRECEDING)
)
QUALIFY row_number() OVER (
    PARTITION BY user_id, transaction_type, dep_or_withdraw ORDER BY peak_sum DESC, window_end) = 1
