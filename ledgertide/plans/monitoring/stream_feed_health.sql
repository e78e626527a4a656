SELECT topic_partition, date_trunc('hour', arrival_time) AS arrival_hour, count(*) AS message_count,
       count(*) FILTER (NOT is_valid) AS invalid_count,
       sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
       min(partition_offset) AS min_offset, max(partition_offset) AS max_offset,
       avg(latency) FILTER (is_valid) AS avg_latency_sec, max(latency) FILTER (is_valid) AS max_latency_sec
FROM (SELECT *, (epoch_us(arrival_time) - epoch_us(event_timestamp)) / 1e6 AS latency FROM messages)
GROUP BY ALL
