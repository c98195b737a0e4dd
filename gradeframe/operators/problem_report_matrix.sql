-- Student-by-problem grid of each usable per-problem report, unattempted problems as zero.
WITH u AS (
  SELECT * FROM problem_reports p
  WHERE NOT EXISTS (SELECT 1 FROM report_file_quarantine z
                    WHERE z.source = 'problem_reports' AND z.course_id = p.course_id AND z.file = p.file)
), e AS (SELECT DISTINCT course_id, file, email FROM u WHERE email IS NOT NULL),
pr AS (SELECT DISTINCT course_id, file, problem_id FROM u)
SELECT e.course_id, e.file, e.email, pr.problem_id,
       coalesce(CAST(regexp_replace(s.pct, '%$', '') AS DOUBLE) / 100, 0.0) AS score
FROM e JOIN pr ON pr.course_id = e.course_id AND pr.file = e.file
LEFT JOIN u s ON s.course_id = e.course_id AND s.file = e.file AND s.email = e.email AND s.problem_id = pr.problem_id
