-- Staff numbered by username.
-- Reference result for DuckDB, with the source tables registered as views under their names.
SELECT *, CAST(row_number() OVER (ORDER BY username) AS BIGINT) AS sn FROM staffs
