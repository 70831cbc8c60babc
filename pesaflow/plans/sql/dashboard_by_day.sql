-- Measures and transaction share per provider and day.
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
),
grid AS (
    SELECT p.provider, CAST(d.day AS DATE) AS day
    FROM providers p CROSS JOIN generate_series(DATE '2024-01-22', DATE '2024-02-04', INTERVAL 1 DAY) AS d(day)
), totals AS (
    SELECT g.provider, g.day,
           CAST(COALESCE(SUM(v.tr_count), 0) AS BIGINT) AS transactions,
           CAST(COALESCE(SUM(v.sum_amount), 0) AS DECIMAL(30,2)) AS amount,
           CAST(COALESCE(SUM(v.sum_fee), 0) AS DECIMAL(30,2)) AS fee,
           CAST(COALESCE(SUM(CASE WHEN v.operation_type = 'IN' THEN v.sum_amount END), 0) AS DECIMAL(30,2)) AS cash_in,
           CAST(COALESCE(SUM(CASE WHEN v.operation_type = 'OUT' THEN v.sum_amount END), 0) AS DECIMAL(30,2)) AS cash_out
    FROM grid g LEFT JOIN valid_daily v ON v.provider = g.provider AND v.day = g.day
    GROUP BY g.provider, g.day
)
SELECT provider, day, transactions, amount, fee, cash_in, cash_out,
       CASE WHEN transactions = 0 THEN 0.0 WHEN SUM(transactions) OVER (PARTITION BY day) = 0 THEN NULL ELSE CAST(transactions AS DOUBLE) / CAST(SUM(transactions) OVER (PARTITION BY day) AS DOUBLE) * 100 END AS transaction_share
FROM totals
