-- Different phone numbers that used each provider on a day, and within 30 and 90 days up to it.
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
), active AS (
    SELECT DISTINCT provider, CAST(ts AS DATE) AS active_day, unnest([regexp_extract(replace(sender, ' ', ''), '^\+?(?:255|0)([0-9]{9})\z', 1),
           regexp_extract(replace(recipient, ' ', ''), '^\+?(?:255|0)([0-9]{9})\z', 1)]) AS number
    FROM typed WHERE ts IS NOT NULL
), calendar AS (
    SELECT provider, CAST(day AS DATE) AS day
    FROM (SELECT unnest(['Airtel', 'Vodacom', 'Tigo', 'Viettel', 'Zantel', 'TTCL']) AS provider),
         (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS day)
)
SELECT c.provider, day, count(DISTINCT CASE WHEN active_day = day THEN number END) AS active_1_day,
       count(DISTINCT CASE WHEN active_day > day - 30 THEN number END) AS active_30_days, count(DISTINCT number) AS active_90_days
FROM calendar c LEFT JOIN active a ON a.provider = c.provider AND active_day BETWEEN day - 89 AND day AND number <> ''
GROUP BY c.provider, day
