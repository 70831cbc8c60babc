-- Per-provider load check of the daily summaries.
-- Reference result for DuckDB, with the source tables registered as views under their names.
WITH providers AS (
    SELECT * FROM (VALUES ('Airtel'), ('Vodacom'), ('Tigo'), ('Viettel'), ('Zantel'), ('TTCL')) AS p(provider)
), groups AS (
    SELECT source, tdate, products_brand, operation_type, tr_count, sum_amount, sum_fee, count(*) AS n
    FROM daily_reports GROUP BY ALL
), per AS (
    SELECT CASE source WHEN 'airtel' THEN 'Airtel' WHEN 'vodacom' THEN 'Vodacom' WHEN 'tigo' THEN 'Tigo'
            WHEN 'halotel' THEN 'Viettel' WHEN 'zantel' THEN 'Zantel' WHEN 'ttcl' THEN 'TTCL' END AS provider,
           SUM(n) AS rows,
           SUM(n) - count(*) AS exact_repeats,
           SUM(CASE WHEN (CASE WHEN regexp_full_match(tdate, '[0-9]{8}') THEN CAST(try_strptime(tdate, '%Y%m%d') AS DATE) END) IS NULL THEN n ELSE 0 END) AS invalid_days,
           SUM(CASE WHEN operation_type IS NOT NULL AND operation_type NOT IN ('IN', 'OUT', 'P2P', 'P2P NR', 'B2P', 'B2P NR', 'P2B', 'B2B', 'O2P', 'O2B', 'A2A', 'AIRTIME', 'USER OP', 'MERCHANT OP', 'OPER OP', 'OTH') THEN n ELSE 0 END) AS unknown_types,
           SUM(CASE WHEN operation_type IS NULL THEN n ELSE 0 END) AS null_types,
           SUM(CASE WHEN tr_count IS NULL THEN n ELSE 0 END) AS null_counts,
           SUM(CASE WHEN sum_amount IS NULL THEN n ELSE 0 END) AS null_amounts
    FROM groups GROUP BY 1
)
SELECT p.provider,
       CAST(coalesce(rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(exact_repeats, 0) AS BIGINT) AS exact_repeats,
       CAST(coalesce(invalid_days, 0) AS BIGINT) AS invalid_days,
       CAST(coalesce(unknown_types, 0) AS BIGINT) AS unknown_types,
       CAST(coalesce(null_types, 0) AS BIGINT) AS null_types,
       CAST(coalesce(null_counts, 0) AS BIGINT) AS null_counts,
       CAST(coalesce(null_amounts, 0) AS BIGINT) AS null_amounts
FROM providers p LEFT JOIN per USING (provider)
