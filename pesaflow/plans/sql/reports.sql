-- Both reports, all providers and types.
-- Reference result for DuckDB, with the source tables registered as views under their names.
WITH daily AS (
    SELECT CASE source WHEN 'airtel' THEN 'Airtel' WHEN 'vodacom' THEN 'Vodacom' WHEN 'tigo' THEN 'Tigo'
            WHEN 'halotel' THEN 'Viettel' WHEN 'zantel' THEN 'Zantel' WHEN 'ttcl' THEN 'TTCL' END AS provider,
           CASE WHEN regexp_full_match(tdate, '[0-9]{8}') THEN CAST(try_strptime(tdate, '%Y%m%d') AS DATE) END AS day,
           products_brand, operation_type, tr_count, sum_amount, sum_fee
    FROM daily_reports
), valid_daily AS (
    SELECT * FROM daily WHERE day IS NOT NULL
), rows AS (
    SELECT * FROM valid_daily WHERE day BETWEEN DATE '2024-01-22' AND DATE '2024-02-04'
), combined AS (
    SELECT 'operation' AS report, provider, products_brand AS operation, operation_type AS type,
           CAST(SUM(tr_count) AS BIGINT) AS transactions,
           CAST(SUM(sum_amount) AS DECIMAL(30,2)) AS amount,
           CAST(SUM(sum_fee) AS DECIMAL(30,2)) AS fee
    FROM rows GROUP BY provider, products_brand, operation_type
    UNION ALL
    SELECT 'type' AS report, provider, NULL AS operation, operation_type AS type,
           CAST(SUM(tr_count) AS BIGINT) AS transactions,
           CAST(SUM(sum_amount) AS DECIMAL(30,2)) AS amount,
           CAST(SUM(sum_fee) AS DECIMAL(30,2)) AS fee
    FROM rows GROUP BY provider, operation_type
)
SELECT report, provider, operation, type, transactions, amount, fee,
       CASE WHEN transactions IS NULL THEN NULL ELSE printf('%.2f', CAST(transactions AS DOUBLE) / pow(1000.0, (CASE WHEN CAST(transactions AS DOUBLE) = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs(CAST(transactions AS DOUBLE))) / 3) AS INTEGER))) END))) || ['', ' K', ' M', ' B', ' T'][(CASE WHEN CAST(transactions AS DOUBLE) = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs(CAST(transactions AS DOUBLE))) / 3) AS INTEGER))) END) + 1] END AS transactions_label,
       CASE WHEN amount IS NULL THEN NULL ELSE printf('%.2f', CAST(amount AS DOUBLE) / pow(1000.0, (CASE WHEN CAST(amount AS DOUBLE) = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs(CAST(amount AS DOUBLE))) / 3) AS INTEGER))) END))) || ['', ' K', ' M', ' B', ' T'][(CASE WHEN CAST(amount AS DOUBLE) = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs(CAST(amount AS DOUBLE))) / 3) AS INTEGER))) END) + 1] END AS amount_label,
       CASE WHEN fee IS NULL THEN NULL ELSE printf('%.2f', CAST(fee AS DOUBLE) / pow(1000.0, (CASE WHEN CAST(fee AS DOUBLE) = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs(CAST(fee AS DOUBLE))) / 3) AS INTEGER))) END))) || ['', ' K', ' M', ' B', ' T'][(CASE WHEN CAST(fee AS DOUBLE) = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs(CAST(fee AS DOUBLE))) / 3) AS INTEGER))) END) + 1] END AS fee_label
FROM combined
