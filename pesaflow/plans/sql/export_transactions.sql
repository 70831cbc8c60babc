-- Search result file read back as text.
-- Reference result for DuckDB, with the source tables registered as views under their names.
WITH txns AS (
    SELECT 'Airtel' AS provider, order_id AS transaction_id, transaction_date, account_msisdn AS sender,
           destination_msisdn AS recipient, credited_amount AS amount, products_brand FROM airtel_transactions
    UNION ALL
    SELECT 'Vodacom', transaction_id, transaction_date, account_msisdn, destination_msisdn, credited_amount, products_brand
    FROM vodacom_transactions
    UNION ALL
    SELECT 'Tigo', transaction_id, transaction_date, customer_msisdn, destination_msisdn, credited_amount, products_brand
    FROM tigo_transactions
    UNION ALL
    SELECT 'Viettel', order_id, transaction_date, account_msisdn, destination_msisdn, credited_amount, products_brand
    FROM halotel_transactions
    UNION ALL
    SELECT 'Zantel', order_id, transaction_date, account_msisdn, destination_msisdn, credited_amount, products_brand
    FROM zantel_transactions
    UNION ALL
    SELECT 'TTCL', order_id, transaction_date, account_msisdn, destination_msisdn, credited_amount, products_brand
    FROM ttcl_transactions
)
SELECT nullif(transaction_id, '') AS "Transaction ID", CAST(transaction_date AS VARCHAR) AS "Transaction Date",
       nullif(sender, '') AS "sender", nullif(recipient, '') AS "Recipient", CAST(amount AS VARCHAR) AS "Amount (TZS)",
       nullif(products_brand, '') AS "Operation"
FROM txns WHERE transaction_date BETWEEN 20240122000000 AND 20240204000000
