SELECT dt, count(*) AS row_count, count(*) FILTER (transaction_amount != rounded) AS wrong_rows,
       sum(transaction_amount)::DECIMAL(28, 2) AS exact_sum, sum(rounded)::DECIMAL(28, 2) AS stored_sum,
       max(abs(transaction_amount - rounded))::DECIMAL(28, 2) AS max_abs_error
FROM (
    SELECT *, TRY_CAST(round(narrowed::DOUBLE * 100) AS HUGEINT) * 0.01 AS rounded
    FROM records WHERE transaction_amount IS NOT NULL AND abs(narrowed::DOUBLE) < 1e16
)
GROUP BY dt
