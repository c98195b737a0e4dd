-- Uploaded export files matched to the gradebook column of their assignment id.
WITH f AS (
  SELECT DISTINCT course_id, file, assignment_id,
         CASE WHEN starts_with(assignment_id, '(') AND ends_with(assignment_id, ')') AND length(assignment_id) >= 2
              THEN substr(assignment_id, 2, length(assignment_id) - 2) ELSE assignment_id END AS target_id
  FROM export_files
), m AS (
  SELECT f.course_id, f.file, a.header, a.position,
         row_number() OVER (PARTITION BY f.course_id, f.file ORDER BY a.position) AS rn
  FROM f JOIN gradebook_assignments a ON a.course_id = f.course_id AND a.assignment_id = f.target_id
)
SELECT f.course_id, f.file, f.target_id, m.header, m.position,
       CASE WHEN f.assignment_id IS NULL THEN 'no target'
            WHEN m.header IS NULL THEN 'unknown assignment' ELSE 'ok' END AS status
FROM f LEFT JOIN m ON m.course_id = f.course_id AND m.file = f.file AND m.rn = 1
