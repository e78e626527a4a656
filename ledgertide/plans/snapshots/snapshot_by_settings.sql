WITH windows AS (
    SELECT * FROM indicator_settings JOIN stored
      ON date_diff('second', event_timestamp, TIMESTAMP '2024-03-13') BETWEEN 0 AND window_days * 86400::BIGINT
    WHERE user_id IS NOT NULL
),
wanted AS (
    SELECT DISTINCT setting_name, user_id, kind AS transaction_type, direction AS dep_or_withdraw
    FROM windows, unnest(transaction_types) kinds (kind), unnest(direction_types) directions (direction)
    WHERE kind IS NOT NULL AND direction IS NOT NULL
)
SELECT wanted.*, count(transaction_amount) AS amount_count,
       CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(28, 2)) AS amount_sum, {{average}} AS amount_avg,
       coalesce(max(transaction_amount), 0) AS amount_max, coalesce(min(transaction_amount), 0) AS amount_min
FROM wanted LEFT JOIN windows t USING (setting_name, user_id, transaction_type, dep_or_withdraw)
GROUP BY ALL
