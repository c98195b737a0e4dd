-- Submitters without a grade (with reasons), and enrolled students who submitted nothing.
WITH graded AS (
  SELECT DISTINCT course_id, email FROM grade_quiz WHERE points IS NOT NULL
), vr AS (
  SELECT course_id, email, reason, min(file) AS first_file,
         CASE WHEN reason LIKE 'Submit after deadline%' THEN 1 WHEN reason LIKE 'Attendance%' THEN 2 ELSE 3 END AS rule_no
  FROM quiz_violations WHERE email IS NOT NULL
  GROUP BY course_id, email, reason
), rs AS (
  SELECT course_id, email, string_agg(reason, ', ' ORDER BY first_file, rule_no) AS reasons
  FROM vr GROUP BY course_id, email
), p1 AS (
  SELECT DISTINCT q.course_id, q.email, q.file
  FROM quiz_submissions q
  WHERE q.email IS NOT NULL
    AND q.course_id IN (SELECT course_id FROM quiz_destinations)
    AND NOT EXISTS (SELECT 1 FROM graded g WHERE g.course_id = q.course_id AND g.email = q.email)
)
SELECT p1.course_id, p1.email, p1.file,
       CASE WHEN z.file IS NOT NULL THEN 'File rejected' ELSE coalesce(rs.reasons, 'Not in gradebook') END AS reasons
FROM p1
LEFT JOIN quiz_file_quarantine z ON z.course_id = p1.course_id AND z.file = p1.file
LEFT JOIN rs ON rs.course_id = p1.course_id AND rs.email = p1.email
UNION ALL
SELECT DISTINCT g.course_id, g.email, CAST(NULL AS VARCHAR) AS file, 'No submission' AS reasons
FROM grade_quiz g
WHERE g.email IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM quiz_submissions q WHERE q.course_id = g.course_id AND q.email = g.email)
