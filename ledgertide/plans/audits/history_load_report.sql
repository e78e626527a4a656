SELECT dt, count(*) AS row_count, count(*) FILTER (is_valid) AS valid_rows, count(*) - count(user_id) AS null_user,
       count(*) - count(transaction_id) AS null_transaction_id, count(*) - count(transaction_amount) AS null_amount,
       count(*) - count(event_timestamp) AS bad_time,
       count(event_timestamp) FILTER (event_timestamp IS DISTINCT FROM stored_timestamp) AS stale_timestamp,
       count(*) - count(DISTINCT s) AS repeated_rows
FROM stored s GROUP BY dt
