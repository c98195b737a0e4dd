-- Rank correlation between the slot and the score of each student's first try at a problem.
WITH tries AS (
  SELECT f.course_id, f.problem_id, l.slot_start, f.score,
         row_number() OVER (PARTITION BY f.course_id, f.email, f.problem_id ORDER BY f.submitted, l.slot_start, f.score) AS place
  FROM attempt_rule_flags f
  JOIN (SELECT DISTINCT course_id, file, slot_start FROM land_quiz_attempts) l ON l.course_id = f.course_id AND l.file = f.file
  WHERE f.kept AND f.email IS NOT NULL AND l.slot_start IS NOT NULL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY course_id, problem_id ORDER BY slot_start)
            + (count(*) OVER (PARTITION BY course_id, problem_id, slot_start) - 1) / 2 AS slot_rank,
         rank() OVER (PARTITION BY course_id, problem_id ORDER BY score)
            + (count(*) OVER (PARTITION BY course_id, problem_id, score) - 1) / 2 AS score_rank,
         min(slot_start) OVER (PARTITION BY course_id, problem_id) AS first_slot,
         max(slot_start) OVER (PARTITION BY course_id, problem_id) AS last_slot
  FROM tries WHERE place = 1
), trends AS (
  SELECT course_id, problem_id, count(*) AS students, count(DISTINCT slot_start) AS slots,
         avg(score) FILTER (slot_start = first_slot) AS first_mean, avg(score) FILTER (slot_start = last_slot) AS last_mean,
         CASE WHEN min(slot_start) < max(slot_start) AND min(score) < max(score) THEN corr(slot_rank, score_rank) END AS trend
  FROM ranked GROUP BY ALL
)
SELECT course_id, problem_id, students, slots, first_mean, last_mean, round(trend, 6) AS trend,
       round(trend * sqrt(students - 1), 6) AS z
FROM trends
