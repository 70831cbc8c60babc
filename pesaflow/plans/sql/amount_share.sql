-- Each provider's share of market amount.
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
SELECT provider, amount, CASE WHEN amount = 0 THEN 0.0 WHEN SUM(amount) OVER () = 0 THEN NULL ELSE CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER () AS DOUBLE) * 100 END AS percentage FROM totals
