-- Staff directory.
-- Reference result for DuckDB, with the source tables registered as views under their names.
SELECT username,
       array_to_string(list_filter([firstname, othernames, surname], lambda x: x IS NOT NULL AND x <> ''), ' ') AS full_name,
       '0' || phone AS phone, email, level, sex, status,
       coalesce(status = 'Unblocked', false) AS is_unblocked, organization
FROM staffs
