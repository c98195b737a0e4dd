-- Correlation of each problem with the rest of its file, and Cronbach's alpha, over the full grid of students and problems.
WITH grid AS (
  SELECT s.course_id, s.file, s.email, p.problem_id, coalesce(b.best_score, 0) AS score
  FROM file_totals s
  JOIN (SELECT DISTINCT course_id, file, problem_id FROM best_attempts) p ON p.course_id = s.course_id AND p.file = s.file
  LEFT JOIN best_attempts b ON b.course_id = s.course_id AND b.file = s.file AND b.email = s.email AND b.problem_id = p.problem_id
), sums AS (
  SELECT course_id, file, email, sum(score) AS total FROM grid GROUP BY ALL
), items AS (
  SELECT g.course_id, g.file, g.problem_id, count(*) AS students, var_pop(score) AS variance,
         CASE WHEN max(score) - min(score) > 1e-9 AND max(total - score) - min(total - score) > 1e-9
              THEN corr(score, total - score) END AS discrimination
  FROM grid g JOIN sums s ON s.course_id = g.course_id AND s.file = g.file AND s.email = g.email
  GROUP BY ALL
), files AS (
  SELECT course_id, file, CASE WHEN max(total) - min(total) > 1e-9 THEN var_pop(total) END AS variance FROM sums GROUP BY ALL
), reliability AS (
  SELECT i.course_id, i.file, CASE WHEN count(*) > 1 THEN count(*) / (count(*) - 1) * (1 - sum(i.variance) / any_value(f.variance)) END AS alpha
  FROM items i JOIN files f ON f.course_id = i.course_id AND f.file = i.file GROUP BY ALL
)
SELECT i.course_id, i.file, i.problem_id, i.students, round(i.discrimination, 6) AS discrimination, round(r.alpha, 6) AS alpha
FROM items i JOIN reliability r ON r.course_id = i.course_id AND r.file = i.file
