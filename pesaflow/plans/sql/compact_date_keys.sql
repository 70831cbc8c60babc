-- Compact integer keys of the tdate texts.
-- Reference result for DuckDB, with the source tables registered as views under their names.
WITH t AS (SELECT DISTINCT tdate FROM daily_reports), s AS (
    SELECT tdate, replace(replace(replace(replace(tdate, '-', ''), ':', ''), ' ', ''), '.', '') AS digits FROM t
)
SELECT tdate, CASE WHEN regexp_full_match(digits, '[0-9]+') THEN TRY_CAST(digits AS BIGINT) END AS key FROM s
