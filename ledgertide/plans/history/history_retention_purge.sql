SELECT dt, count(*) FILTER (NOT expired) AS kept_rows,
       CAST(coalesce(sum(transaction_amount) FILTER (NOT expired), 0) AS DECIMAL(28, 2)) AS kept_amount,
       count(*) FILTER (expired) AS moved_rows,
       CAST(coalesce(sum(transaction_amount) FILTER (expired), 0) AS DECIMAL(28, 2)) AS moved_amount
FROM (SELECT *, coalesce(event_timestamp < '2024-03-06', dt < '2024-03-06') AS expired FROM stored)
GROUP BY dt
