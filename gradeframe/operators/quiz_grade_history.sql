-- Every quiz grade with the period between the uploads that made and replaced it.
WITH arrivals AS (
  SELECT course_id, file, min(uploaded_at) AS arrived FROM export_files GROUP BY course_id, file
), totals AS (
  SELECT t.course_id, t.email, t.file, t.total, coalesce(a.arrived, TIMESTAMP '9999-01-01') AS arrived
  FROM file_totals t LEFT JOIN arrivals a ON a.course_id = t.course_id AND a.file = t.file
), steps AS (
  SELECT *, (SELECT max(e.total) FROM totals e WHERE e.course_id = t.course_id AND e.email = t.email AND e.arrived < t.arrived) AS earlier,
         (SELECT max(e.total) FROM totals e WHERE e.course_id = t.course_id AND e.email = t.email AND e.arrived = t.arrived) AS best
  FROM totals t
), versions AS (
  SELECT course_id, email, arrived, max(total) AS total, min(file) AS file FROM steps
  WHERE total >= best - 1e-9 AND (earlier IS NULL OR best > earlier + 1e-9) GROUP BY course_id, email, arrived
), periods AS (
  SELECT *, row_number() OVER w AS version, lead(arrived) OVER w AS next FROM versions WINDOW w AS (PARTITION BY course_id, email ORDER BY arrived)
)
SELECT g.course_id, g.row_no, g.email, CAST(p.version AS INTEGER) AS version, nullif(p.arrived, TIMESTAMP '9999-01-01') AS valid_from,
       nullif(p.next, TIMESTAMP '9999-01-01') AS valid_to, p.next IS NULL AS current, p.file, p.total * d.points_possible AS points
FROM (SELECT DISTINCT course_id, row_no, email FROM grade_quiz WHERE points IS NOT NULL) g
JOIN periods p ON p.course_id = g.course_id AND p.email = g.email
JOIN quiz_destinations d ON d.course_id = g.course_id
