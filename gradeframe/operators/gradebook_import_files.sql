-- The records that the import files of all quiz and report grades hold, header lines included.
WITH targets AS (
  SELECT DISTINCT m.course_id, m.header, t.position FROM merge_report_grades m
  JOIN resolve_upload_targets t ON t.course_id = m.course_id AND t.file = m.file
), report_rows AS (
  SELECT g.course_id, t.header, g.row_no, g.student, g.user_id, g.login, g.sis_login, g.section, g.cells[t.position + 1] AS label, CAST(NULL AS DOUBLE) AS points
  FROM gradebook g JOIN targets t ON t.course_id = g.course_id WHERE g.row_no < 2
  UNION ALL
  SELECT g.course_id, m.header, g.row_no, g.student, g.user_id, g.login, g.sis_login, g.section, NULL, m.points
  FROM merge_report_grades m JOIN gradebook g ON g.course_id = m.course_id AND g.row_no = m.row_no
), body AS (
  SELECT course_id, 'quiz' AS source, header, line + 1 AS line, student, user_id, login, sis_login, section, meta_text AS label, points FROM gradebook_import_rows
  UNION ALL
  SELECT course_id, 'report', header, 1 + row_number() OVER (PARTITION BY course_id, header ORDER BY row_no, points NULLS FIRST),
         student, user_id, login, sis_login, section, label, points FROM report_rows
)
SELECT course_id, source, header, line, coalesce(student, '') AS student, coalesce(user_id, '') AS user_id, coalesce(login, '') AS login,
       coalesce(sis_login, '') AS sis_login, coalesce(section, '') AS section, coalesce(label, '') AS label, points FROM body
UNION ALL
SELECT DISTINCT course_id, source, header, 1, 'Student', 'ID', 'SIS User ID', 'SIS Login ID', 'Section', header, CAST(NULL AS DOUBLE) FROM body
