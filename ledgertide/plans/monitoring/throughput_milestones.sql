SELECT *, processed_count / nullif(elapsed_sec, 0) AS messages_per_sec
FROM (
    SELECT topic_partition, row_number() OVER (one_log ORDER BY arrival_time, message_id) AS processed_count,
           message_id,
           (epoch_us(arrival_time) - epoch_us(min(arrival_time) OVER one_log)) / 1e6 AS elapsed_sec
    FROM txn_messages
    WINDOW one_log AS (PARTITION BY topic_partition)
    QUALIFY processed_count % 1000 = 0 OR processed_count = count(*) OVER one_log
)
