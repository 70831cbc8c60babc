-- Staff whose level is NOC Agent.
-- Reference result for DuckDB, with the source tables registered as views under their names.
SELECT * FROM staffs WHERE level = 'NOC Agent'
