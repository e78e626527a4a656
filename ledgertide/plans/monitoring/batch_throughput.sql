SELECT batch_id,
       CASE WHEN duration_sec IS NULL THEN 'failed' WHEN message_count = 0 THEN 'empty' ELSE 'done' END AS status,
       message_count, duration_sec, message_count / duration_sec AS messages_per_sec
FROM (
    SELECT batch_id, (SELECT count(*) FROM picked_up WHERE picked_up.batch_id = batch_runs.batch_id) AS message_count,
           CASE WHEN finished_at >= started_at THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 + 1e-6 END
               AS duration_sec
    FROM batch_runs
)
