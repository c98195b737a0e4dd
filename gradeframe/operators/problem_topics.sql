-- Each quiz problem with a kept attempt: title of its earliest kept row and canonical topic.
WITH k AS (
  SELECT course_id, file, problem_id, title,
         row_number() OVER (PARTITION BY course_id, file, problem_id ORDER BY row_no) AS rn
  FROM flagged_attempts WHERE kept
)
SELECT course_id, file, problem_id, title,
       CASE WHEN contains(lower(title), 'functions') THEN 'Functions'
            WHEN contains(lower(title), 'conditional') THEN 'Conditional'
            WHEN contains(lower(title), 'debugging') THEN 'Debugging'
            WHEN contains(lower(title), 'loops') THEN 'Loops'
            WHEN contains(lower(title), 'indexing') THEN 'Indexing'
            WHEN contains(lower(title), 'plotting') THEN 'Plotting' END AS topic
FROM k WHERE rn = 1
