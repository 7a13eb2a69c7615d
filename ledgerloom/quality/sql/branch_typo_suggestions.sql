WITH spellings AS (SELECT branch_clean AS name, count(*) AS n FROM silver_sales WHERE branch_clean <> '' GROUP BY ALL),
-- DuckDB counts edits in bytes, so each character in use is first given a one-byte stand-in.
alphabet AS (SELECT list_distinct(flatten(list(string_split(name, '')))) AS letters FROM spellings),
coded AS (
    SELECT name, n, array_to_string([chr(list_position(letters, c)) FOR c IN string_split(name, '')], '') AS code
    FROM spellings, alphabet
)
SELECT rare.name AS branch, rare.n AS sale_rows, common.name AS suggested_branch, common.n AS suggested_rows,
    levenshtein(rare.code, common.code)::INTEGER AS distance
FROM coded AS rare JOIN coded AS common ON common.n >= 20 * rare.n
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY rare.name ORDER BY distance, common.n DESC, common.name) = 1
