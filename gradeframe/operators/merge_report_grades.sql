-- The latest uploaded export's rows per course and gradebook column.
WITH rows AS (
  SELECT course_id, file, header, row_no, login, points FROM grade_problem_reports
  UNION ALL SELECT course_id, file, header, row_no, login, points FROM grade_total_reports
), up AS (SELECT course_id, file, max(uploaded_at) AS uploaded_at FROM export_files GROUP BY course_id, file),
w AS (
  SELECT course_id, header, file FROM (
    SELECT f.course_id, f.header, f.file,
           row_number() OVER (PARTITION BY f.course_id, f.header ORDER BY up.uploaded_at DESC, f.file DESC) AS rn
    FROM (SELECT DISTINCT course_id, header, file FROM rows) f
    LEFT JOIN up ON up.course_id = f.course_id AND up.file = f.file) WHERE rn = 1
)
SELECT r.course_id, r.header, r.file, up.uploaded_at, r.row_no, r.login, r.points
FROM rows r JOIN w ON w.course_id = r.course_id AND w.header = r.header AND w.file = r.file
LEFT JOIN up ON up.course_id = r.course_id AND up.file = r.file
