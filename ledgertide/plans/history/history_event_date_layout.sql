SELECT event_date, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (dt != event_date) AS moved_rows,
       CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(28, 2)) AS amount_sum,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM (SELECT *, coalesce(strftime(event_timestamp, '%Y-%m-%d'), 'unknown') AS event_date FROM stored)
GROUP BY event_date
