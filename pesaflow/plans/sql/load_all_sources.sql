-- Rows read, loaded and quarantined per source and provider.
-- Reference result for DuckDB, with the source tables registered as views under their names.
WITH daily AS (
    SELECT CASE source WHEN 'airtel' THEN 'Airtel' WHEN 'vodacom' THEN 'Vodacom' WHEN 'tigo' THEN 'Tigo'
            WHEN 'halotel' THEN 'Viettel' WHEN 'zantel' THEN 'Zantel' WHEN 'ttcl' THEN 'TTCL' END AS provider,
           CASE WHEN regexp_full_match(tdate, '[0-9]{8}') THEN CAST(try_strptime(tdate, '%Y%m%d') AS DATE) END AS day,
           products_brand, operation_type, tr_count, sum_amount, sum_fee
    FROM daily_reports
), valid_daily AS (
    SELECT * FROM daily WHERE day IS NOT NULL
), txns AS (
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
),
t AS (SELECT provider, (CASE WHEN transaction_date BETWEEN 10000000000000 AND 99999999999999
            THEN try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d%H%M%S') END) IS NOT NULL AS ok FROM txns),
d AS (SELECT provider, day IS NOT NULL AS ok FROM daily),
both_tables AS (
    SELECT 'daily' AS source_table, provider, ok FROM d
    UNION ALL
    SELECT 'transactions', provider, ok FROM t
), tables AS (SELECT * FROM (VALUES ('daily'), ('transactions')) AS x(source_table))
SELECT k.source_table, p.provider,
       CAST(count(b.ok) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE b.ok) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE NOT b.ok) AS BIGINT) AS rows_quarantined
FROM tables k CROSS JOIN providers p
LEFT JOIN both_tables b ON b.source_table = k.source_table AND b.provider = p.provider
GROUP BY k.source_table, p.provider
