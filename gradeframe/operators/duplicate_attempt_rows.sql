-- Quiz export rows occurring more than once.
SELECT course_id, file, row_no, count(*) AS copies
FROM quiz_submissions
GROUP BY course_id, file, row_no, student, email, problem_id, title, assignment_title, pct, submitted_text, solution
HAVING count(*) >= 2
