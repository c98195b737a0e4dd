-- Which gradebook cells the quiz grades would fill, change or clear.
WITH p AS (
  SELECT q.course_id, q.row_no, q.email, g.cells[d.position + 1] AS old_text, q.points
  FROM grade_quiz q
  JOIN quiz_destinations d ON d.course_id = q.course_id
  JOIN gradebook g ON g.course_id = q.course_id AND g.row_no = q.row_no
), v AS (
  SELECT *, CASE WHEN regexp_full_match(old_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                 THEN CAST(old_text AS DOUBLE) END AS old_value
  FROM p
)
SELECT course_id, row_no, email, old_text, old_value, points,
       CASE WHEN old_value IS NULL AND points IS NOT NULL THEN 'fill'
            WHEN coalesce(length(old_text), 0) > 0 AND points IS NULL THEN 'clear'
            WHEN old_value = points THEN 'same'
            WHEN old_value IS NOT NULL AND points IS NOT NULL THEN 'change'
            ELSE 'none' END AS status
FROM v
