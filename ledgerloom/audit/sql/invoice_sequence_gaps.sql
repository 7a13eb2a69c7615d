WITH invoices AS (
    SELECT regexp_replace(upper(invoice_no), '\d+$', '') AS series, regexp_extract(invoice_no, '\d+$') AS digits
    FROM silver_sales
),
steps AS (
    SELECT series, digits::BIGINT AS low,
        lead(digits::BIGINT) OVER (PARTITION BY series ORDER BY digits::BIGINT) AS high
    FROM invoices WHERE length(digits) BETWEEN 1 AND 18
)
SELECT series, low + 1 AS gap_start, high - 1 AS gap_end, high - low - 1 AS missing_count
FROM steps WHERE high > low + 1
