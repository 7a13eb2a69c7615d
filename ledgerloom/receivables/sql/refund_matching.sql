WITH named AS (
    SELECT upper(trim(transaction_id, ' ')) AS refund_key,
        arg_min(upper(trim(original_transaction_id, ' ')), row_id) AS original_key
    FROM refund_references WHERE trim(original_transaction_id, ' ') <> '' GROUP BY ALL
),
paired AS (
    SELECT refund.transaction_id, refund.net_amount_clean AS refund_amount, original_key,
        original.net_amount_clean AS original_amount,
        CASE WHEN original.row_id IS NOT NULL THEN
            sum(coalesce(refund.net_amount_clean, 0)) OVER (PARTITION BY original_key ORDER BY refund.row_id)
        END::DECIMAL(28, 2) AS refunded_total
    FROM valid_sales AS refund
    LEFT JOIN named ON refund_key = upper(refund.transaction_id)
    LEFT JOIN (FROM valid_sales WHERE status_clean IS DISTINCT FROM 'Refunded') AS original
        ON upper(original.transaction_id) = original_key
    WHERE refund.status_clean = 'Refunded'
)
SELECT *, CASE
    WHEN original_key IS NULL THEN 'no_reference'
    WHEN refunded_total IS NULL THEN 'no_original'
    WHEN refund_amount IS NULL OR original_amount IS NULL THEN 'amount_unknown'
    WHEN refunded_total > original_amount THEN 'above_amount'
    ELSE 'matched' END AS outcome
FROM paired
