WITH sent AS (
    SELECT arrival_time, field_name,
           CASE kinds[list_position(names, field_name)]
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_kind
    FROM (
        SELECT arrival_time, names, list_reverse(json_type(record, '$.*')) AS kinds,
               unnest(list_distinct(names)) AS field_name
        FROM messages
    )
)
SELECT arrival_time::DATE AS arrival_date, field_name, json_kind, count(*) AS message_count,
       min(arrival_time) AS first_seen,
       (json_kind = 'number' AND field_name IN ('user_id', 'transaction_id', 'transaction_amount'))
           OR (json_kind = 'string' AND field_name IN ('timestamp_str', 'transaction_type', 'dep_or_withdraw'))
           AS as_declared
FROM sent GROUP BY 1, 2, 3
