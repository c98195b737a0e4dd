-- Landed attempts joined to attendance by exact email, with the default rules applied (helper).
WITH j AS (
  SELECT l.*, q.pct, q.assignment_title, a.present_text, a.student_num, a.time_out,
         coalesce(TRY_CAST(a.present_text AS DOUBLE) = 1 OR lower(a.present_text) = 'true'
                  OR starts_with(a.present_text, 'y') OR starts_with(a.present_text, 'Y'), false) AS present,
         coalesce(CASE WHEN regexp_full_match(a.time_out, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                       THEN CAST(l.slot_start AS DATE) + CAST(a.time_out AS TIME) END,
                  l.slot_end) AS cutoff
  FROM land_quiz_attempts l
  JOIN (SELECT DISTINCT course_id, file, row_no, pct, assignment_title FROM quiz_submissions) q
    ON q.course_id = l.course_id AND q.file = l.file AND q.row_no = l.row_no
  LEFT JOIN attendance a ON a.course_id = l.course_id AND a.email = l.email
), r AS (
  SELECT j.*, coalesce(submitted > cutoff, false) AS late,
         coalesce((version = '1' AND student_num % 10 IN (0, 1, 2, 3))
                  OR (version = '2' AND student_num % 10 IN (4, 5, 6))
                  OR (version = '3' AND student_num % 10 IN (7, 8, 9)), false) AS version_ok
  FROM j
)
SELECT r.*,
       NOT late AND present AND version_ok AS kept,
       CASE WHEN late THEN ['Submit after deadline']
            WHEN NOT present THEN ['Attendance']
            WHEN NOT version_ok THEN ['Quiz version mismatch']
            ELSE CAST([] AS VARCHAR[]) END AS reasons
FROM r
