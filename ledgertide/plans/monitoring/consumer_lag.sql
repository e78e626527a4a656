WITH dated AS (
    SELECT *, (SELECT min(finished_at) FROM batch_runs WHERE finished_at >= started_at AND started_at >= arrival_time)
                  AS committed_at
    FROM (SELECT topic_partition, partition_offset, arrival_time FROM txn_messages)
),
seen AS (
    SELECT *, coalesce(committed_at > observed_at, true) AS waits
    FROM generate_series(TIMESTAMP '2024-03-13', TIMESTAMP '2024-03-17', INTERVAL 1 MINUTE) minutes (observed_at)
    JOIN dated ON arrival_time <= observed_at
)
SELECT observed_at, topic_partition, count(*) AS arrived_messages, count(*) FILTER (waits) AS lag_messages,
       coalesce(epoch_us(observed_at) - epoch_us(min(arrival_time) FILTER (waits)), 0) / 1e6 AS lag_sec,
       max(partition_offset) AS newest_offset, max(partition_offset) FILTER (NOT waits) AS committed_offset
FROM seen
GROUP BY observed_at, topic_partition
