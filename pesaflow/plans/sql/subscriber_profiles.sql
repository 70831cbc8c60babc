-- One profile per phone number over all feeds.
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
), parties AS (
    SELECT amount, ts, regexp_extract(replace(sender, ' ', ''), '^\+?(?:255|0)([0-9]{9})\z', 1) AS s,
           regexp_extract(replace(recipient, ' ', ''), '^\+?(?:255|0)([0-9]{9})\z', 1) AS r
    FROM typed WHERE ts IS NOT NULL
), sides AS (
    SELECT s AS own, r AS other, amount AS sent, NULL AS received, 1 AS is_sent, ts FROM parties
    UNION ALL
    SELECT r, s, NULL, amount, 0, ts FROM parties
)
SELECT '255' || own AS phone_number, CAST(sum(is_sent) AS BIGINT) AS sent_transactions,
       CAST(coalesce(sum(sent), 0) AS DECIMAL(30, 2)) AS sent_amount,
       CAST(sum(1 - is_sent) AS BIGINT) AS received_transactions,
       CAST(coalesce(sum(received), 0) AS DECIMAL(30, 2)) AS received_amount,
       count(DISTINCT CASE WHEN other <> '' AND other <> own THEN other END) AS counterparties,
       count(DISTINCT CAST(ts AS DATE)) AS active_days, min(ts) AS first_seen, max(ts) AS last_seen
FROM sides WHERE own <> '' GROUP BY own
