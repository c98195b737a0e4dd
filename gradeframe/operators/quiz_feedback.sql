-- For every quiz grade, the problems behind it with scores, attempts and rule reasons.
WITH problems AS (
  SELECT DISTINCT course_id, file, problem_id FROM attempt_rule_flags
), reasons AS (
  SELECT course_id, file, problem_id, email, list_sort(list(DISTINCT reason)) AS reasons
  FROM (SELECT course_id, file, problem_id, email, unnest(reasons) AS reason FROM attempt_rule_flags) GROUP BY ALL
), attempts AS (
  SELECT course_id, file, problem_id, email, count(DISTINCT row_no) AS attempts FROM attempt_rule_flags WHERE email IS NOT NULL GROUP BY ALL
), entries AS (
  SELECT s.course_id, s.email, s.file, p.problem_id, coalesce(a.attempts, 0) AS attempts,
         coalesce(b.best_score, CASE WHEN EXISTS (SELECT 1 FROM best_attempts o WHERE o.course_id = p.course_id AND o.file = p.file AND o.problem_id = p.problem_id) THEN 0.0 END) AS score,
         coalesce(r.reasons, []) AS reasons
  FROM (SELECT DISTINCT course_id, file, email FROM attempts) s
  JOIN problems p ON p.course_id = s.course_id AND p.file = s.file
  LEFT JOIN attempts a ON a.course_id = s.course_id AND a.file = s.file AND a.email = s.email AND a.problem_id = p.problem_id
  LEFT JOIN best_attempts b ON b.course_id = s.course_id AND b.file = s.file AND b.email = s.email AND b.problem_id = p.problem_id
  LEFT JOIN reasons r ON r.course_id = s.course_id AND r.file = s.file AND r.email = s.email AND r.problem_id = p.problem_id
)
SELECT g.course_id, g.row_no, g.email, g.student, g.points, t.best_file AS graded_file,
       list({'file': e.file, 'problem_id': e.problem_id, 'attempts': e.attempts, 'score': e.score, 'reasons': e.reasons} ORDER BY e.file, e.problem_id) AS problems
FROM (SELECT DISTINCT course_id, row_no, email, student, points FROM grade_quiz) g
JOIN entries e ON e.course_id = g.course_id AND e.email = g.email
LEFT JOIN best_totals t ON t.course_id = g.course_id AND t.email = g.email
GROUP BY ALL
