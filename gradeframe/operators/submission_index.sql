-- Who submitted to which quiz export file, rejected files included.
SELECT course_id, email, file, count(*) AS rows, min(row_no) AS first_row_no
FROM quiz_submissions
WHERE email IS NOT NULL
GROUP BY course_id, email, file
