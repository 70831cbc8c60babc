-- Reported against counted daily sums per provider, day and product.
-- Reference result for DuckDB, with the source tables registered as views under their names.
WITH txns AS (
    SELECT 'Airtel' AS provider, 'airtel:' || order_id AS reference, transaction_date, credited_amount AS amount, products_brand
    FROM airtel_transactions
    UNION ALL
    SELECT 'Vodacom', 'vodacom:' || transaction_id, transaction_date, credited_amount, products_brand FROM vodacom_transactions
    UNION ALL
    SELECT 'Tigo', 'tigo:' || transaction_id, transaction_date, credited_amount, products_brand FROM tigo_transactions
    UNION ALL
    SELECT 'Viettel', 'halotel:' || order_id, transaction_date, credited_amount, products_brand FROM halotel_transactions
    UNION ALL
    SELECT 'Zantel', 'zantel:' || order_id, transaction_date, credited_amount, products_brand FROM zantel_transactions
    UNION ALL
    SELECT 'TTCL', 'ttcl:' || order_id, transaction_date, credited_amount, products_brand FROM ttcl_transactions
), typed AS (
    SELECT *, CAST(CASE WHEN transaction_date BETWEEN 10000000000000 AND 99999999999999
            THEN try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d%H%M%S') END AS DATE) AS day FROM txns
), numbered AS (
    -- A charge is one booking: of the rows that repeat a transaction, one gets the fee.
    SELECT *, row_number() OVER (PARTITION BY reference ORDER BY day, products_brand NULLS FIRST) AS repeat
    FROM typed WHERE day IS NOT NULL
), both_sides AS (
    SELECT provider, day, products_brand, 1 AS n, amount, CASE WHEN repeat = 1 THEN fee END AS fee, FALSE AS reported
    FROM numbered LEFT JOIN charges USING (reference)
    UNION ALL
    SELECT CASE source WHEN 'airtel' THEN 'Airtel' WHEN 'vodacom' THEN 'Vodacom' WHEN 'tigo' THEN 'Tigo'
                       WHEN 'halotel' THEN 'Viettel' WHEN 'zantel' THEN 'Zantel' WHEN 'ttcl' THEN 'TTCL' END,
           CAST(try_strptime(tdate, '%Y%m%d') AS DATE), products_brand, tr_count, sum_amount, sum_fee, TRUE
    FROM daily_reports WHERE regexp_full_match(tdate, '[0-9]{8}') AND try_strptime(tdate, '%Y%m%d') IS NOT NULL
), sums AS (
    SELECT provider, day, lower(trim(products_brand)) AS product,
           CAST(coalesce(sum(n) FILTER (reported), 0) AS BIGINT) AS reported_transactions,
           CAST(coalesce(sum(n) FILTER (NOT reported), 0) AS BIGINT) AS counted_transactions,
           CAST(coalesce(sum(amount) FILTER (reported), 0) AS DECIMAL(30, 2)) AS reported_amount,
           CAST(coalesce(sum(amount) FILTER (NOT reported), 0) AS DECIMAL(30, 2)) AS counted_amount,
           CAST(coalesce(sum(fee) FILTER (reported), 0) AS DECIMAL(30, 2)) AS reported_fee,
           CAST(coalesce(sum(fee) FILTER (NOT reported), 0) AS DECIMAL(30, 2)) AS counted_fee,
           bool_or(reported) AS any_reported, bool_or(NOT reported) AS any_counted
    FROM both_sides GROUP BY ALL
)
SELECT * EXCLUDE (any_reported, any_counted),
       CASE WHEN NOT any_reported THEN 'not reported' WHEN NOT any_counted THEN 'no transactions'
            WHEN reported_transactions = counted_transactions AND reported_amount = counted_amount AND reported_fee = counted_fee
            THEN 'equal' ELSE 'different' END AS status
FROM sums
