SELECT transaction_id, txn_date, sale.customer_key, version_no, risk_rating, kyc_status_clean
FROM valid_sales AS sale
LEFT JOIN customer_risk_history AS history ON sale.customer_key = history.customer_key AND valid_from::DATE <= txn_date
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY version_no DESC) = 1
