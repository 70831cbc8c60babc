-- Midnight key of each staff request's day.
-- Reference result for DuckDB, with the source tables registered as views under their names.
SELECT request_id,
       CAST(strftime(CAST(submitted_at AS DATE), '%Y%m%d') AS BIGINT) * 1000000 AS midnight_key
FROM staff_requests
