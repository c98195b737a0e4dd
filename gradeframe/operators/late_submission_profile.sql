-- How late the late attempts were, per export file.
WITH l AS (
  SELECT * FROM quiz_violations WHERE reason = 'Submit after deadline'
), o AS (
  SELECT course_id, file, seconds_past_due,
         row_number() OVER (PARTITION BY course_id, file ORDER BY seconds_past_due) AS rk,
         count(*) OVER (PARTITION BY course_id, file) AS n
  FROM l
)
SELECT a.course_id, a.file, a.late_rows, a.late_students, m.seconds_past_due AS median_seconds, a.max_seconds
FROM (SELECT course_id, file, count(*) AS late_rows, count(DISTINCT email) AS late_students,
             max(seconds_past_due) AS max_seconds FROM l GROUP BY course_id, file) a
LEFT JOIN o m ON m.course_id = a.course_id AND m.file = a.file AND m.rk = greatest(1, CAST(ceil(0.5 * m.n) AS BIGINT))
