-- Market dashboard, 2024-01-22 to 2024-02-04.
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
), market AS (
    SELECT SUM(transactions) AS mt, SUM(amount) AS ma, SUM(fee) AS mf, SUM(cash_in) AS mi, SUM(cash_out) AS mo
    FROM totals
), shared AS (
    SELECT t.*,
           CAST(m.mt AS BIGINT) AS market_transactions,
           CAST(m.ma AS DECIMAL(30,2)) AS market_amount,
           CAST(m.mf AS DECIMAL(30,2)) AS market_fee,
           CAST(m.mi AS DECIMAL(30,2)) AS market_cash_in,
           CAST(m.mo AS DECIMAL(30,2)) AS market_cash_out,
           CASE WHEN t.transactions = 0 THEN 0.0 WHEN m.mt = 0 THEN NULL ELSE CAST(t.transactions AS DOUBLE) / CAST(m.mt AS DOUBLE) * 100 END AS transaction_share,
           CASE WHEN t.amount = 0 THEN 0.0 WHEN m.ma = 0 THEN NULL ELSE CAST(t.amount AS DOUBLE) / CAST(m.ma AS DOUBLE) * 100 END AS amount_share,
           CASE WHEN t.fee = 0 THEN 0.0 WHEN m.mf = 0 THEN NULL ELSE CAST(t.fee AS DOUBLE) / CAST(m.mf AS DOUBLE) * 100 END AS fee_share
    FROM totals t CROSS JOIN market m
)
SELECT provider, transactions, amount, fee, cash_in, cash_out,
       market_transactions, market_amount, market_fee, market_cash_in, market_cash_out,
       transaction_share, amount_share, fee_share,
       CASE WHEN transactions = 0 THEN '0%' WHEN transaction_share IS NULL THEN NULL ELSE printf('%.1f', transaction_share) || '%' END AS transaction_share_label,
       CASE WHEN amount = 0 THEN '0%' WHEN amount_share IS NULL THEN NULL ELSE printf('%.1f', amount_share) || '%' END AS amount_share_label,
       CASE WHEN fee = 0 THEN '0%' WHEN fee_share IS NULL THEN NULL ELSE printf('%.1f', fee_share) || '%' END AS fee_share_label
FROM shared
