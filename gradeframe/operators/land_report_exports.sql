-- Typed score rows of both single-assignment export kinds, rejected files left out.
SELECT p.course_id, p.file, p.row_no, 'problem report' AS kind, p.email, CAST(NULL AS VARCHAR) AS login, p.problem_id,
       CAST(regexp_replace(p.pct, '%$', '') AS DOUBLE) / 100 AS score,
       CAST(NULL AS DOUBLE) AS total_score, CAST(NULL AS DOUBLE) AS max_points
FROM problem_reports p
WHERE NOT EXISTS (SELECT 1 FROM report_file_quarantine z
                  WHERE z.source = 'problem_reports' AND z.course_id = p.course_id AND z.file = p.file)
UNION ALL
SELECT t.course_id, t.file, t.row_no, 'total report', t.email, t.login, NULL, NULL, t.total_score, t.max_points
FROM total_reports t
WHERE NOT EXISTS (SELECT 1 FROM report_file_quarantine z
                  WHERE z.source = 'total_reports' AND z.course_id = t.course_id AND z.file = t.file)
