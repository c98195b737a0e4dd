-- Rows whose percent reads differently as a decimal than from its digits only.
WITH r AS (
  SELECT 'quiz_submissions' AS source, course_id, file, row_no, pct FROM quiz_submissions
  UNION ALL SELECT 'problem_reports', course_id, file, row_no, pct FROM problem_reports
), s AS (
  SELECT *,
         CASE WHEN regexp_full_match(regexp_replace(pct, '%$', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(regexp_replace(pct, '%$', '') AS DOUBLE) / 100 END AS decimal_score,
         CASE WHEN length(regexp_replace(pct, '[^0-9]', '', 'g')) > 0
              THEN CAST(CAST(regexp_replace(pct, '[^0-9]', '', 'g') AS HUGEINT) AS DOUBLE) / 100 END AS digits_score
  FROM r
)
SELECT * FROM s WHERE decimal_score IS DISTINCT FROM digits_score
