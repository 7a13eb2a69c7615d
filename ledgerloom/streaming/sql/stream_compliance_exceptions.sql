SELECT * FROM gold_compliance_exceptions
