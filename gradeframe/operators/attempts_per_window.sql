-- Attempts and distinct submitters per course in ten-minute clock windows.
WITH w AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, submitted) AS window_start FROM land_quiz_attempts)
SELECT course_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS attempts,
       count(DISTINCT email) AS students
FROM w GROUP BY course_id, window_start
