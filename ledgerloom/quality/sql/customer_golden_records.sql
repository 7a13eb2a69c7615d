WITH RECURSIVE neighbours AS (
    SELECT unnest([customer_key_a, customer_key_b]) AS customer_key, unnest([customer_key_b, customer_key_a]) AS other
    FROM near_duplicate_customers
),
reached(origin, customer_key) AS (
    SELECT customer_key, customer_key FROM valid_customers
    UNION
    SELECT origin, other FROM reached JOIN neighbours USING (customer_key)
),
firms AS (SELECT origin AS customer_key, min(customer_key) AS golden_key FROM reached GROUP BY origin),
usable AS (
    SELECT golden_key, firms.customer_key, (raw.loaded_at, row_id) AS moment, record.customer_name,
        if(is_valid_phone = 1, phone_clean, NULL) AS phone_clean, email_clean, record.address,
        if(is_valid_pan = 1, pan_raw, NULL) AS pan_raw, if(is_valid_gst = 1, gst_no_raw, NULL) AS gst_no_raw,
        record.risk_rating, kyc_status_clean
    FROM silver_customers AS record
    JOIN customer_master AS raw USING (row_id)
    JOIN firms ON firms.customer_key = upper(record.customer_id)
),
merged AS (
    SELECT golden_key, count(DISTINCT customer_key) AS members,
        arg_max(COLUMNS(* EXCLUDE (golden_key, customer_key, moment)), moment)
    FROM usable GROUP BY golden_key
),
sold AS (
    SELECT golden_key, count(*) AS sales, sum(net_amount_clean) AS net
    FROM valid_sales JOIN firms USING (customer_key) GROUP BY golden_key
)
SELECT merged.*, coalesce(sales, 0) AS transactions, coalesce(net, 0)::DECIMAL(28, 2) AS net_sales
FROM merged LEFT JOIN sold USING (golden_key)
