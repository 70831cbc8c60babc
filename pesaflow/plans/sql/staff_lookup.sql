-- Staff rows of usernames with a login.
-- Reference result for DuckDB, with the source tables registered as views under their names.
SELECT * FROM staffs WHERE username IN (SELECT username FROM staff_logins)
