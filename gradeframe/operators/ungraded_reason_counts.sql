-- Ungraded students per course and single reason.
SELECT course_id, reason, count(DISTINCT email) AS students
FROM (SELECT course_id, email, unnest(string_split(reasons, ', ')) AS reason FROM quiz_ungraded)
GROUP BY course_id, reason
