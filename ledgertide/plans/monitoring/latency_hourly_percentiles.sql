WITH latencies AS (
    SELECT unnest(['per_event', 'per_batch']) AS job_style, date_trunc('hour', arrival_time) AS arrival_hour,
           (epoch_us(unnest([arrival_time, started_at])) - epoch_us(event_timestamp)) / 1e6 AS latency
    FROM picked_up WHERE is_valid
)
SELECT job_style, arrival_hour, n AS message_count, ascending[(50 * n + 99) // 100] AS p50_sec,
       ascending[(95 * n + 99) // 100] AS p95_sec, ascending[(99 * n + 99) // 100] AS p99_sec, ascending[n] AS max_sec
FROM (
    SELECT job_style, arrival_hour, count(*) AS n, list(latency ORDER BY latency) AS ascending
    FROM latencies WHERE latency IS NOT NULL GROUP BY ALL
)
