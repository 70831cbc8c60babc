-- Money that may have come back to its sender through other phone numbers within 24 hours.
-- Reference result for DuckDB, with the source tables registered as views under their names.
WITH RECURSIVE txns AS (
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
), moves AS (
    SELECT DISTINCT regexp_extract(replace(sender, ' ', ''), '^\+?(?:255|0)([0-9]{9})\z', 1) AS s,
           regexp_extract(replace(recipient, ' ', ''), '^\+?(?:255|0)([0-9]{9})\z', 1) AS r, ts
    FROM typed WHERE ts IS NOT NULL AND amount > 0 AND s <> '' AND r <> '' AND s <> r
), ways AS (
    SELECT s AS origin, ts AS sent_at, r AS holder, ts AS arrived, s AS via FROM moves
    UNION
    SELECT w.origin, w.sent_at, m.r, m.ts, m.s
    FROM ways w JOIN moves m ON m.s = w.holder AND m.ts > w.arrived AND m.ts <= w.sent_at + INTERVAL 24 HOURS
    WHERE w.holder <> w.origin
)
SELECT '255' || origin AS phone_number, sent_at, min(arrived) AS returned_at, '255' || arg_min(via, (arrived, via)) AS returned_from
FROM ways WHERE holder = origin GROUP BY origin, sent_at
