-- Quiz export files rejected as a whole, with the first failing check.
WITH f AS (
  SELECT course_id, file, count(*) AS rows, count(DISTINCT email) AS emails,
         bool_and(name_ok) AS name_ok, bool_and(score IS NOT NULL) AS score_ok,
         bool_and(submitted IS NOT NULL) AS time_ok
  FROM parsed_quiz_rows
  GROUP BY course_id, file
)
SELECT course_id, file,
       CASE WHEN NOT name_ok THEN 'bad name' WHEN NOT score_ok THEN 'bad score' ELSE 'bad time' END AS reason,
       rows, emails
FROM f
WHERE NOT (name_ok AND score_ok AND time_ok)
