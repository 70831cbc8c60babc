-- Magnitude labels of the dashboard measures.
-- Reference result for DuckDB, with the source tables registered as views under their names.
WITH daily AS (
    SELECT CASE source WHEN 'airtel' THEN 'Airtel' WHEN 'vodacom' THEN 'Vodacom' WHEN 'tigo' THEN 'Tigo'
            WHEN 'halotel' THEN 'Viettel' WHEN 'zantel' THEN 'Zantel' WHEN 'ttcl' THEN 'TTCL' END AS provider,
           CASE WHEN regexp_full_match(tdate, '[0-9]{8}') THEN CAST(try_strptime(tdate, '%Y%m%d') AS DATE) END AS day,
           products_brand, operation_type, tr_count, sum_amount, sum_fee
    FROM daily_reports
), valid_daily AS (
    SELECT * FROM daily WHERE day IS NOT NULL
), providers AS (
    SELECT * FROM (VALUES ('Airtel'), ('Vodacom'), ('Tigo'), ('Viettel'), ('Zantel'), ('TTCL')) AS p(provider)
), totals AS (
    SELECT p.provider,
           CAST(COALESCE(SUM(d.tr_count), 0) AS BIGINT) AS transactions,
           CAST(COALESCE(SUM(d.sum_amount), 0) AS DECIMAL(30,2)) AS amount,
           CAST(COALESCE(SUM(d.sum_fee), 0) AS DECIMAL(30,2)) AS fee,
           CAST(COALESCE(SUM(CASE WHEN d.operation_type = 'IN' THEN d.sum_amount END), 0) AS DECIMAL(30,2)) AS cash_in,
           CAST(COALESCE(SUM(CASE WHEN d.operation_type = 'OUT' THEN d.sum_amount END), 0) AS DECIMAL(30,2)) AS cash_out
    FROM providers p
    LEFT JOIN (SELECT * FROM valid_daily WHERE day BETWEEN DATE '2024-01-22' AND DATE '2024-02-04') d ON d.provider = p.provider
    GROUP BY p.provider
)
SELECT provider,
       CASE WHEN transactions IS NULL THEN NULL ELSE printf('%.2f', CAST(transactions AS DOUBLE) / pow(1000.0, (CASE WHEN CAST(transactions AS DOUBLE) = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs(CAST(transactions AS DOUBLE))) / 3) AS INTEGER))) END))) || ['', ' K', ' M', ' B', ' T'][(CASE WHEN CAST(transactions AS DOUBLE) = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs(CAST(transactions AS DOUBLE))) / 3) AS INTEGER))) END) + 1] END AS transactions_label,
       CASE WHEN amount IS NULL THEN NULL ELSE printf('%.2f', CAST(amount AS DOUBLE) / pow(1000.0, (CASE WHEN CAST(amount AS DOUBLE) = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs(CAST(amount AS DOUBLE))) / 3) AS INTEGER))) END))) || ['', ' K', ' M', ' B', ' T'][(CASE WHEN CAST(amount AS DOUBLE) = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs(CAST(amount AS DOUBLE))) / 3) AS INTEGER))) END) + 1] END AS amount_label,
       CASE WHEN fee IS NULL THEN NULL ELSE printf('%.2f', CAST(fee AS DOUBLE) / pow(1000.0, (CASE WHEN CAST(fee AS DOUBLE) = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs(CAST(fee AS DOUBLE))) / 3) AS INTEGER))) END))) || ['', ' K', ' M', ' B', ' T'][(CASE WHEN CAST(fee AS DOUBLE) = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs(CAST(fee AS DOUBLE))) / 3) AS INTEGER))) END) + 1] END AS fee_label,
       CASE WHEN cash_in IS NULL THEN NULL ELSE printf('%.2f', CAST(cash_in AS DOUBLE) / pow(1000.0, (CASE WHEN CAST(cash_in AS DOUBLE) = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs(CAST(cash_in AS DOUBLE))) / 3) AS INTEGER))) END))) || ['', ' K', ' M', ' B', ' T'][(CASE WHEN CAST(cash_in AS DOUBLE) = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs(CAST(cash_in AS DOUBLE))) / 3) AS INTEGER))) END) + 1] END AS cash_in_label,
       CASE WHEN cash_out IS NULL THEN NULL ELSE printf('%.2f', CAST(cash_out AS DOUBLE) / pow(1000.0, (CASE WHEN CAST(cash_out AS DOUBLE) = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs(CAST(cash_out AS DOUBLE))) / 3) AS INTEGER))) END))) || ['', ' K', ' M', ' B', ' T'][(CASE WHEN CAST(cash_out AS DOUBLE) = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs(CAST(cash_out AS DOUBLE))) / 3) AS INTEGER))) END) + 1] END AS cash_out_label
FROM totals
