-- Per course and problem: students, mean best score, full marks, mean attempts.
SELECT course_id, problem_id, count(*) AS students, avg(best_score) AS mean_best,
       count(*) FILTER (WHERE best_score = 1) AS full_marks, avg(attempts) AS mean_attempts
FROM best_attempts GROUP BY course_id, problem_id
