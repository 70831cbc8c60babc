-- Access audit of every known username.
-- Reference result for DuckDB, with the source tables registered as views under their names.
WITH names AS (
    SELECT username FROM staffs UNION SELECT username FROM staff_logins
), logins AS (SELECT DISTINCT username FROM staff_logins)
SELECT n.username,
       CASE WHEN l.username IS NULL THEN 'no_account'
            WHEN s.username IS NULL THEN 'no_profile'
            WHEN s.status = 'Blocked' THEN 'blocked'
            ELSE 'active' END AS outcome,
       s.firstname, s.surname, s.level
FROM names n LEFT JOIN logins l ON l.username = n.username LEFT JOIN staffs s ON s.username = n.username
