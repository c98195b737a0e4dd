-- Points per gradebook student for every usable total-score file, matched by login.
WITH u AS (
  SELECT * FROM total_reports t
  WHERE NOT EXISTS (SELECT 1 FROM report_file_quarantine z
                    WHERE z.source = 'total_reports' AND z.course_id = t.course_id AND z.file = t.file)
), files AS (
  SELECT DISTINCT u.course_id, u.file, t.header, a.points_possible
  FROM u JOIN resolve_upload_targets t ON t.course_id = u.course_id AND t.file = u.file AND t.status = 'ok'
  LEFT JOIN gradebook_assignments a ON a.course_id = t.course_id AND a.position = t.position
), r AS (
  SELECT course_id, file, login,
         CASE WHEN max_points = 0 THEN (CASE WHEN total_score > 0 THEN 1.0 WHEN total_score < 0 THEN 0.0 END)
              WHEN total_score / max_points < 0 THEN 0.0
              WHEN total_score / max_points > 1 THEN 1.0
              ELSE total_score / max_points END AS ratio
  FROM u WHERE login IS NOT NULL
)
SELECT f.course_id, f.file, f.header, g.row_no, g.login, r.ratio * f.points_possible AS points
FROM gradebook g JOIN files f ON f.course_id = g.course_id
LEFT JOIN r ON r.course_id = f.course_id AND r.file = f.file AND r.login = g.login
WHERE g.row_no >= 2
