-- Per student number: courses listing the student and courses with quiz work.
WITH g AS (
  SELECT g.course_id, g.student_num, r.email
  FROM gradebook g LEFT JOIN roster r ON r.course_id = g.course_id AND r.login = g.login
  WHERE g.row_no >= 2 AND g.student_num IS NOT NULL
)
SELECT student_num, count(DISTINCT course_id) AS courses,
       count(DISTINCT course_id) FILTER (WHERE EXISTS (
         SELECT 1 FROM submission_index s WHERE s.course_id = g.course_id AND s.email = g.email)) AS quiz_courses
FROM g GROUP BY student_num
