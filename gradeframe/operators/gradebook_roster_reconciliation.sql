-- Logins on one side only of gradebook and roster.
WITH g AS (SELECT course_id, login, count(*) AS n FROM gradebook WHERE row_no >= 2 AND login IS NOT NULL
           GROUP BY course_id, login),
r AS (SELECT course_id, login, count(*) AS n FROM roster WHERE login IS NOT NULL GROUP BY course_id, login)
SELECT g.course_id, g.login, 'gradebook only' AS status, g.n AS gradebook_rows, 0 AS roster_rows
FROM g WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.course_id = g.course_id AND r.login = g.login)
UNION ALL
SELECT r.course_id, r.login, 'roster only', 0, r.n
FROM r WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.course_id = r.course_id AND g.login = r.login)
