-- Per-provider load check of the feeds.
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
), providers AS (
    SELECT * FROM (VALUES ('Airtel'), ('Vodacom'), ('Tigo'), ('Viettel'), ('Zantel'), ('TTCL')) AS p(provider)
), groups AS (
    SELECT provider, transaction_id, transaction_date, sender, recipient, amount, products_brand, count(*) AS n
    FROM txns GROUP BY ALL
), per AS (
    SELECT provider,
           SUM(n) AS rows,
           SUM(n) - count(*) AS exact_repeats,
           SUM(CASE WHEN (CASE WHEN transaction_date BETWEEN 10000000000000 AND 99999999999999
            THEN try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d%H%M%S') END) IS NULL THEN n ELSE 0 END) AS invalid_dates,
           SUM(CASE WHEN sender IS NULL THEN n ELSE 0 END) AS null_senders,
           SUM(CASE WHEN recipient IS NULL THEN n ELSE 0 END) AS null_recipients,
           SUM(CASE WHEN amount IS NULL THEN n ELSE 0 END) AS null_amounts,
           SUM(CASE WHEN amount < 0 THEN n ELSE 0 END) AS negative_amounts
    FROM groups GROUP BY provider
)
SELECT p.provider,
       CAST(coalesce(rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(exact_repeats, 0) AS BIGINT) AS exact_repeats,
       CAST(coalesce(invalid_dates, 0) AS BIGINT) AS invalid_dates,
       CAST(coalesce(null_senders, 0) AS BIGINT) AS null_senders,
       CAST(coalesce(null_recipients, 0) AS BIGINT) AS null_recipients,
       CAST(coalesce(null_amounts, 0) AS BIGINT) AS null_amounts,
       CAST(coalesce(negative_amounts, 0) AS BIGINT) AS negative_amounts
FROM providers p LEFT JOIN per USING (provider)
