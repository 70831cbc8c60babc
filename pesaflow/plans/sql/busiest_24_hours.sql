-- The most that each phone number sent within any 24 hours, and when.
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
), typed AS (
    SELECT *, CASE WHEN transaction_date BETWEEN 10000000000000 AND 99999999999999
            THEN try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d%H%M%S') END AS ts FROM txns
), sent AS (
    SELECT regexp_extract(replace(sender, ' ', ''), '^\+?(?:255|0)([0-9]{9})\z', 1) AS s, ts, amount
    FROM (SELECT DISTINCT * FROM typed WHERE ts IS NOT NULL AND amount > 0) WHERE s <> ''
), windows AS (
    SELECT s, ts, sum(amount) OVER following AS amount, count(*) OVER following AS n
    FROM sent WINDOW following AS (PARTITION BY s ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 86399 SECONDS FOLLOWING)
)
SELECT '255' || s AS phone_number, ts AS window_start, n AS transactions, CAST(amount AS DECIMAL(30, 2)) AS peak_amount
FROM windows QUALIFY row_number() OVER (PARTITION BY s ORDER BY amount DESC, ts) = 1
