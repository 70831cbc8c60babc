-- All transactions with display serial numbers.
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
), ranked AS (
    SELECT *, CAST(list_position(['TTCL', 'Zantel', 'Viettel', 'Tigo', 'Airtel', 'Vodacom'], provider) AS INTEGER) AS provider_rank FROM txns
)
SELECT *,
       CAST(row_number() OVER (ORDER BY provider_rank ASC NULLS FIRST, transaction_date ASC NULLS FIRST,
                               transaction_id ASC NULLS FIRST, sender ASC NULLS FIRST, recipient ASC NULLS FIRST,
                               amount ASC NULLS FIRST, products_brand ASC NULLS FIRST) AS BIGINT) AS sn
FROM ranked
