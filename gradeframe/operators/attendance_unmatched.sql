-- Attendance rows whose email matches no roster email exactly.
SELECT a.course_id, a.sheet, a.row_no, a.email,
       EXISTS (SELECT 1 FROM roster r WHERE r.course_id = a.course_id AND lower(r.email) = lower(a.email)) AS case_only
FROM attendance a
WHERE a.email IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM roster r WHERE r.course_id = a.course_id AND r.email = a.email)
