-- Per-type report file for OUT read back as text.
-- Reference result for DuckDB, with the source tables registered as views under their names.
WITH daily AS (
    SELECT CASE source WHEN 'airtel' THEN 'Airtel' WHEN 'vodacom' THEN 'Vodacom' WHEN 'tigo' THEN 'Tigo'
            WHEN 'halotel' THEN 'Viettel' WHEN 'zantel' THEN 'Zantel' WHEN 'ttcl' THEN 'TTCL' END AS provider,
           CASE WHEN regexp_full_match(tdate, '[0-9]{8}') THEN CAST(try_strptime(tdate, '%Y%m%d') AS DATE) END AS day,
           products_brand, operation_type, tr_count, sum_amount, sum_fee
    FROM daily_reports
), valid_daily AS (
    SELECT * FROM daily WHERE day IS NOT NULL
)
SELECT nullif(operation_type, '') AS "Type",
       CAST(CAST(SUM(tr_count) AS BIGINT) AS VARCHAR) AS "Transactions",
       CAST(CAST(SUM(sum_amount) AS DECIMAL(30,2)) AS VARCHAR) AS "Amount",
       CAST(CAST(SUM(sum_fee) AS DECIMAL(30,2)) AS VARCHAR) AS "Fee",
       provider AS "Operator"
FROM valid_daily WHERE day BETWEEN DATE '2024-01-22' AND DATE '2024-02-04' AND operation_type = 'OUT'
GROUP BY provider, operation_type
