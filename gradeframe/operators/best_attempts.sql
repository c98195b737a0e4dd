-- Best kept score per student, quiz file and problem.
SELECT course_id, file, email, problem_id, max(score) AS best_score, count(DISTINCT row_no) AS attempts
FROM attempt_rule_flags
WHERE kept AND email IS NOT NULL
GROUP BY course_id, file, email, problem_id
