-- Per course, the gradebook column receiving quiz grades and its points possible (helper).
WITH d AS (
  SELECT t.course_id, t.header, t.position,
         row_number() OVER (PARTITION BY t.course_id ORDER BY t.position) AS rn
  FROM resolve_upload_targets t
  WHERE t.status = 'ok'
    AND EXISTS (SELECT 1 FROM quiz_submissions q WHERE q.course_id = t.course_id AND q.file = t.file)
)
SELECT d.course_id, d.header, d.position,
       CASE WHEN regexp_full_match(g.cells[d.position + 1], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(g.cells[d.position + 1] AS DOUBLE) END AS points_possible
FROM d LEFT JOIN gradebook g ON g.course_id = d.course_id AND g.row_no = 1
WHERE d.rn = 1
