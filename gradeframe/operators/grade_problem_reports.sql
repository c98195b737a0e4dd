-- Points per class-list row for every usable per-problem report file.
WITH u AS (
  SELECT *, CAST(regexp_replace(pct, '%$', '') AS DOUBLE) / 100 AS score FROM problem_reports p
  WHERE NOT EXISTS (SELECT 1 FROM report_file_quarantine z
                    WHERE z.source = 'problem_reports' AND z.course_id = p.course_id AND z.file = p.file)
), files AS (
  SELECT DISTINCT u.course_id, u.file, t.header, a.points_possible
  FROM u JOIN resolve_upload_targets t ON t.course_id = u.course_id AND t.file = u.file AND t.status = 'ok'
  LEFT JOIN gradebook_assignments a ON a.course_id = t.course_id AND a.position = t.position
), d AS (SELECT course_id, file, count(DISTINCT problem_id) AS divisor FROM u GROUP BY course_id, file),
fr AS (
  SELECT u.course_id, u.file, u.email,
         CAST(sum(CAST(CAST(u.score AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) / d.divisor AS fraction
  FROM u JOIN d ON d.course_id = u.course_id AND d.file = u.file
  WHERE u.email IS NOT NULL GROUP BY u.course_id, u.file, u.email, d.divisor
)
SELECT f.course_id, f.file, f.header, c.row_no, c.login, c.email, fr.fraction * f.points_possible AS points
FROM class_list c JOIN files f ON f.course_id = c.course_id
LEFT JOIN fr ON fr.course_id = f.course_id AND fr.file = f.file AND fr.email = c.email
