-- Tigo's feed in its own layout.
-- Reference result for DuckDB, with the source tables registered as views under their names.
SELECT transaction_id, transaction_date, customer_msisdn, destination_msisdn, credited_amount, products_brand
FROM tigo_transactions
