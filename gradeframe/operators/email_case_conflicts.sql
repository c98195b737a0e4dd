-- Emails written with different case or outer spaces across roster, attendance and quiz exports.
WITH e AS (
  SELECT course_id, email FROM roster WHERE email IS NOT NULL
  UNION ALL SELECT course_id, email FROM attendance WHERE email IS NOT NULL
  UNION ALL SELECT course_id, email FROM quiz_submissions WHERE email IS NOT NULL
)
SELECT course_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS folded, count(DISTINCT email) AS variants,
       count(*) AS rows
FROM e GROUP BY course_id, folded HAVING count(DISTINCT email) >= 2
