-- Gradebook import layout: metadata rows first, then students in template order.
WITH r AS (
  SELECT g.course_id, g.row_no, g.student, g.user_id, g.login, g.sis_login, g.section, d.header,
         CAST(NULL AS VARCHAR) AS email, g.cells[d.position + 1] AS meta_text, CAST(NULL AS DOUBLE) AS points
  FROM gradebook g JOIN quiz_destinations d ON d.course_id = g.course_id
  WHERE g.row_no < 2
  UNION ALL
  SELECT course_id, row_no, student, user_id, login, sis_login, section, header, email, NULL, points
  FROM grade_quiz
)
SELECT course_id, row_number() OVER (PARTITION BY course_id ORDER BY row_no, email NULLS FIRST) AS line,
       row_no, student, user_id, login, sis_login, section, header, meta_text, points
FROM r
