-- Top ten best totals per course, ties kept.
SELECT * FROM (
  SELECT course_id, email, best_total,
         CAST(1 + (SELECT count(*) FROM best_totals o WHERE o.course_id = b.course_id AND o.best_total > b.best_total)
              AS INTEGER) AS rank
  FROM best_totals b
) WHERE rank <= 10
