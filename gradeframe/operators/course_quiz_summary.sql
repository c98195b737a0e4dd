-- One line per course on the quiz outcome.
WITH g AS (
  SELECT course_id, count(DISTINCT row_no) AS enrolled,
         count(DISTINCT row_no) FILTER (WHERE points IS NOT NULL) AS graded
  FROM grade_quiz GROUP BY course_id
), m AS (
  SELECT course_id, avg(points) AS mean_points
  FROM (SELECT DISTINCT course_id, row_no, email, points FROM grade_quiz WHERE points IS NOT NULL) GROUP BY course_id
), u AS (
  SELECT course_id, count(DISTINCT email) FILTER (WHERE file IS NOT NULL) AS ungraded_submitters,
         count(*) FILTER (WHERE file IS NULL) AS no_submission
  FROM quiz_ungraded GROUP BY course_id
)
SELECT g.course_id, g.enrolled, g.graded, m.mean_points, coalesce(u.ungraded_submitters, 0) AS ungraded_submitters,
       coalesce(u.no_submission, 0) AS no_submission
FROM g LEFT JOIN m ON m.course_id = g.course_id LEFT JOIN u ON u.course_id = g.course_id
