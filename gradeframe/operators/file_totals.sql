-- Normalized total per quiz file and student; scores summed exactly as decimals.
WITH d AS (
  SELECT course_id, file, count(DISTINCT problem_id) AS divisor FROM best_attempts GROUP BY course_id, file
)
SELECT b.course_id, b.file, b.email, CAST(sum(CAST(CAST(b.best_score AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) / d.divisor AS total, count(*) AS problems, d.divisor
FROM best_attempts b JOIN d ON d.course_id = b.course_id AND d.file = b.file
GROUP BY b.course_id, b.file, b.email, d.divisor
