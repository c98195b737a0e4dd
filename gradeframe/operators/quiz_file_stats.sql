-- Per accepted quiz file: slot, version and attempt counts.
WITH l AS (
  SELECT course_id, file, min(day) AS day, min(hour) AS hour, min(version) AS version, min(slot_start) AS slot_start,
         count(*) AS attempts, count(DISTINCT email) AS students, count(DISTINCT problem_id) AS problems
  FROM land_quiz_attempts GROUP BY course_id, file
), f AS (
  SELECT course_id, file, count(DISTINCT row_no) FILTER (WHERE kept) AS kept_rows,
         count(DISTINCT row_no) FILTER (WHERE list_contains(reasons, 'Submit after deadline')) AS late_rows
  FROM attempt_rule_flags GROUP BY course_id, file
)
SELECT l.*, coalesce(f.kept_rows, 0) AS kept_rows, coalesce(f.late_rows, 0) AS late_rows
FROM l LEFT JOIN f ON f.course_id = l.course_id AND f.file = l.file
