-- Total-score rows that will grade oddly, with their issues.
SELECT * FROM (
  SELECT course_id, file, row_no,
         list_filter([CASE WHEN login IS NULL THEN 'null login' END,
                      CASE WHEN total_score IS NULL THEN 'null total' END,
                      CASE WHEN total_score < 0 THEN 'negative total' END,
                      CASE WHEN total_score > max_points THEN 'above maximum' END,
                      CASE WHEN max_points <= 0 THEN 'non-positive maximum' END], lambda x: x IS NOT NULL) AS issues
  FROM total_reports
) WHERE len(issues) > 0
