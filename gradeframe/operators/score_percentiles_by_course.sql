-- Exact nearest-rank percentiles of quiz points per course.
WITH v AS (SELECT DISTINCT course_id, row_no, email, points FROM grade_quiz WHERE points IS NOT NULL),
o AS (
  SELECT course_id, points, row_number() OVER (PARTITION BY course_id ORDER BY points) AS rk,
         count(*) OVER (PARTITION BY course_id) AS n
  FROM v
), q AS (SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9]) AS q)
SELECT o.course_id, q.q, o.n, o.points AS value
FROM o, q WHERE o.rk = greatest(1, CAST(ceil(q.q * o.n) AS BIGINT))
