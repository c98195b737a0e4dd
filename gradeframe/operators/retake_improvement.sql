-- First sitting against best sitting for students with totals in several files.
WITH s AS (SELECT DISTINCT course_id, file, slot_start FROM land_quiz_attempts),
t AS (
  SELECT f.*, s.slot_start,
         row_number() OVER (PARTITION BY f.course_id, f.email ORDER BY s.slot_start, f.file) AS rn,
         count(*) OVER (PARTITION BY f.course_id, f.email) AS files,
         max(f.total) OVER (PARTITION BY f.course_id, f.email) AS best_total
  FROM file_totals f LEFT JOIN s ON s.course_id = f.course_id AND s.file = f.file
)
SELECT course_id, email, files, file AS first_file, total AS first_total, best_total, best_total - total AS gain
FROM t WHERE rn = 1 AND files >= 2
