-- Quiz points per enrolled student for each course's quiz column.
SELECT g.course_id, g.row_no, g.student, g.user_id, g.login, g.sis_login, g.section, d.header, r.email,
       bt.best_total * d.points_possible AS points
FROM gradebook g
JOIN quiz_destinations d ON d.course_id = g.course_id
LEFT JOIN roster r ON r.course_id = g.course_id AND r.login = g.login
LEFT JOIN best_totals bt ON bt.course_id = g.course_id AND bt.email = r.email
WHERE g.row_no >= 2
