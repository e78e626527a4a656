SELECT user_id, TIMESTAMP '2024-01-13' AS window_start, TIMESTAMP '2024-01-15' AS window_end, {{snapshot_indicators}}
FROM (
    SELECT user_id, TRY_CAST(value::VARCHAR AS DECIMAL(18, 2)) AS transaction_amount,
           CASE event_type WHEN 'click' THEN 'atm' WHEN 'view' THEN 'check' END AS transaction_type,
           if(regexp_full_match(try(json_extract(props, '$.k')), '-?\d*[02468]'), 'dep', 'credit') AS dep_or_withdraw
    FROM events WHERE user_id IS NOT NULL AND ts BETWEEN '2024-01-13' AND '2024-01-15'
) t
GROUP BY user_id
