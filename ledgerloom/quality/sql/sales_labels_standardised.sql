WITH typed AS (
    SELECT row_id, trim(COLUMNS('^(region|branch|product_category|status|payment_mode)$'), ' ')
    FROM sales_transactions
),
regions(label, spellings) AS (
    VALUES ('North', ['NORTH', 'N']), ('South', ['SOUTH', 'S']), ('East', ['EAST', 'E']), ('West', ['WEST', 'W']),
        ('Central', ['CENTRAL'])
),
typos(typo, label) AS (
    VALUES ('Ahemdabad', 'Ahmedabad'), ('Bangalroe', 'Bangalore'), ('Hyderbad', 'Hyderabad'), ('Jaippur', 'Jaipur'),
        ('Nagppur', 'Nagpur'), ('Patana', 'Patna')
),
categories(label) AS (VALUES ('Loans'), ('Mutual Funds'), ('Fixed Deposits'), ('Credit Cards'), ('Insurance')),
statuses(label) AS (VALUES ('Completed'), ('Pending'), ('Cancelled'), ('Failed'), ('In Process'), ('Refunded'))
SELECT row_id,
    regions.label AS region_clean,
    coalesce(typos.label, upper(branch[:1]) || lower(branch[2:])) AS branch_clean,
    if(upper(product_category) = 'LONAS', 'Loans', categories.label) AS product_category_clean,
    statuses.label AS status_clean,
    nullif(upper(payment_mode), '') AS payment_mode_clean
FROM typed
LEFT JOIN regions ON list_contains(spellings, upper(region))
LEFT JOIN typos ON upper(typo) = upper(branch)
LEFT JOIN categories ON upper(categories.label) = upper(product_category)
LEFT JOIN statuses ON upper(statuses.label) = upper(status)
