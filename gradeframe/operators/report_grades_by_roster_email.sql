-- Report points of roster emails whose logins the gradebook lacks.
WITH usable AS (
  SELECT *, CAST(regexp_replace(pct, '%$', '') AS DOUBLE) / 100 AS score FROM problem_reports p
  WHERE NOT EXISTS (SELECT 1 FROM report_file_quarantine z WHERE z.source = 'problem_reports' AND z.course_id = p.course_id AND z.file = p.file)
), files AS (
  SELECT u.course_id, u.file, t.header, any_value(a.points_possible) AS points_possible, count(DISTINCT u.problem_id) AS divisor
  FROM usable u JOIN resolve_upload_targets t ON t.course_id = u.course_id AND t.file = u.file AND t.status = 'ok'
  LEFT JOIN gradebook_assignments a ON a.course_id = t.course_id AND a.position = t.position
  GROUP BY u.course_id, u.file, t.header
), emails AS (
  SELECT DISTINCT course_id, email FROM roster r WHERE email IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM roster s JOIN gradebook g ON g.course_id = s.course_id AND g.login = s.login AND g.row_no >= 2
    WHERE s.course_id = r.course_id AND s.email = r.email)
)
SELECT f.course_id, f.file, f.header, e.email,
       (SELECT CAST(sum(CAST(CAST(u.score AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) FROM usable u
        WHERE u.course_id = f.course_id AND u.file = f.file AND u.email = e.email) / f.divisor * f.points_possible AS points,
       EXISTS (SELECT 1 FROM roster s JOIN gradebook g ON g.course_id = s.course_id AND g.student_num = s.student_num AND g.login IS NULL AND g.row_no >= 2
               WHERE s.course_id = e.course_id AND s.email = e.email) AS blank_login
FROM emails e JOIN files f ON f.course_id = e.course_id
