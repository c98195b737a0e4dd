-- Landed problems nobody attempted validly in their file.
WITH p AS (
  SELECT course_id, file, problem_id, count(*) AS attempts, count(DISTINCT email) AS students
  FROM land_quiz_attempts GROUP BY course_id, file, problem_id
), pl AS (
  SELECT course_id, file, count(DISTINCT problem_id) AS problems_landed FROM land_quiz_attempts GROUP BY course_id, file
), d AS (
  SELECT course_id, file, count(DISTINCT problem_id) AS divisor FROM best_attempts GROUP BY course_id, file
)
SELECT p.course_id, p.file, p.problem_id, p.attempts, p.students, pl.problems_landed, coalesce(d.divisor, 0) AS divisor
FROM p JOIN pl ON pl.course_id = p.course_id AND pl.file = p.file
LEFT JOIN d ON d.course_id = p.course_id AND d.file = p.file
WHERE NOT EXISTS (SELECT 1 FROM best_attempts b
                  WHERE b.course_id = p.course_id AND b.file = p.file AND b.problem_id = p.problem_id)
