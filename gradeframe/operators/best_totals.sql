-- Best quiz total per course and student, with the file giving it.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY course_id, email ORDER BY total DESC, file) AS rn,
         count(*) OVER (PARTITION BY course_id, email) AS files
  FROM file_totals
)
SELECT course_id, email, total AS best_total, file AS best_file, files FROM r WHERE rn = 1
