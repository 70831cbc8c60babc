-- Each product's transactions day by day, and their change against the median of the 28 days before.
-- Reference result for DuckDB, with the source tables registered as views under their names.
WITH daily AS (
    SELECT CASE source WHEN 'airtel' THEN 'Airtel' WHEN 'vodacom' THEN 'Vodacom' WHEN 'tigo' THEN 'Tigo'
            WHEN 'halotel' THEN 'Viettel' WHEN 'zantel' THEN 'Zantel' WHEN 'ttcl' THEN 'TTCL' END AS provider,
           CASE WHEN regexp_full_match(tdate, '[0-9]{8}') THEN CAST(try_strptime(tdate, '%Y%m%d') AS DATE) END AS day,
           products_brand, operation_type, tr_count, sum_amount, sum_fee
    FROM daily_reports
), valid_daily AS (
    SELECT * FROM daily WHERE day IS NOT NULL
), named AS (
    SELECT provider, lower(trim(products_brand)) AS product, day, tr_count FROM valid_daily
), calendar AS (
    SELECT provider, product, CAST(day AS DATE) AS day
    FROM (SELECT DISTINCT provider, product FROM named),
         (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS day)
), counted AS (
    SELECT c.provider, c.product, c.day, CAST(coalesce(sum(tr_count), 0) AS BIGINT) AS transactions
    FROM calendar c LEFT JOIN named n
      ON n.provider IS NOT DISTINCT FROM c.provider AND n.product IS NOT DISTINCT FROM c.product AND n.day = c.day
    GROUP BY ALL
), compared AS (
    SELECT *, CAST(median(transactions) OVER (PARTITION BY provider, product ORDER BY day
            ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS DOUBLE) AS usual_transactions
    FROM counted
)
SELECT *, CASE WHEN usual_transactions <> 0
        THEN (transactions - usual_transactions) / usual_transactions * 100 END AS change_percent
FROM compared WHERE day >= DATE '2024-01-29'
