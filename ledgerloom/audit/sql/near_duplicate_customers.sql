WITH pairs AS (
    SELECT a.customer_key AS customer_key_a, b.customer_key AS customer_key_b, pin_code_clean,
        string_split(upper(a.customer_name), '') AS name_a, string_split(upper(b.customer_name), '') AS name_b,
        list_distinct(name_a || name_b) AS letters
    FROM valid_customers AS a JOIN valid_customers AS b USING (pin_code_clean)
    WHERE a.is_valid_pin = 1 AND a.customer_key < b.customer_key
)
-- DuckDB counts edits in bytes, so each character of a pair is first given a one-byte stand-in.
SELECT customer_key_a, customer_key_b, pin_code_clean,
    levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN name_a], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN name_b], '')
    )::INTEGER AS distance
FROM pairs WHERE distance <= 2
