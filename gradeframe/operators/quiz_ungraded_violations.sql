-- Violation rows of students left without a quiz grade.
SELECT v.* FROM quiz_violations v
WHERE EXISTS (SELECT 1 FROM quiz_ungraded u WHERE u.course_id = v.course_id AND u.email = v.email)
