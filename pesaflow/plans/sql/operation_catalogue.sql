-- The operation catalogue.
-- Reference result for DuckDB, with the source tables registered as views under their names.
SELECT products_brand AS name, 'Airtel' AS operator, operation_type AS type, _from AS "from", _to AS "to"
FROM airtel_lookup
