-- Raw daily rows with provider label.
-- Reference result for DuckDB, with the source tables registered as views under their names.
SELECT *, CASE source WHEN 'airtel' THEN 'Airtel' WHEN 'vodacom' THEN 'Vodacom' WHEN 'tigo' THEN 'Tigo'
            WHEN 'halotel' THEN 'Viettel' WHEN 'zantel' THEN 'Zantel' WHEN 'ttcl' THEN 'TTCL' END AS provider
FROM daily_reports
