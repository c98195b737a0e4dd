-- Kind of each uploaded export from its header row, and its landed row count.
WITH f AS (SELECT course_id, file, min(headers) AS headers FROM export_files GROUP BY course_id, file),
c AS (
  SELECT course_id, file, count(*) AS rows FROM (
    SELECT course_id, file FROM quiz_submissions
    UNION ALL SELECT course_id, file FROM problem_reports
    UNION ALL SELECT course_id, file FROM total_reports) GROUP BY course_id, file
)
SELECT f.course_id, f.file,
       CASE WHEN list_contains(f.headers, 'Problem ID') THEN 'problem report'
            WHEN list_contains(f.headers, 'SID') THEN 'total report' ELSE 'unknown' END AS kind,
       coalesce(c.rows, 0) AS rows
FROM f LEFT JOIN c ON c.course_id = f.course_id AND c.file = f.file
