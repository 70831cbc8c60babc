-- Whole-market measures over the period.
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
SELECT CAST(COALESCE(SUM(tr_count), 0) AS BIGINT) AS transactions,
       CAST(COALESCE(SUM(sum_amount), 0) AS DECIMAL(30,2)) AS amount,
       CAST(COALESCE(SUM(sum_fee), 0) AS DECIMAL(30,2)) AS fee,
       CAST(COALESCE(SUM(CASE WHEN operation_type = 'IN' THEN sum_amount END), 0) AS DECIMAL(30,2)) AS cash_in,
       CAST(COALESCE(SUM(CASE WHEN operation_type = 'OUT' THEN sum_amount END), 0) AS DECIMAL(30,2)) AS cash_out
FROM valid_daily
WHERE provider IS NOT NULL AND day BETWEEN DATE '2024-01-22' AND DATE '2024-02-04'
