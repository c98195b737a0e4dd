-- Per quiz file and student: best score per topic, file total and student number.
WITH bt AS (
  SELECT b.*, t.topic FROM best_attempts b
  LEFT JOIN problem_topics t ON t.course_id = b.course_id AND t.file = b.file AND t.problem_id = b.problem_id
), s AS (
  SELECT course_id, file, email,
         max(CASE WHEN topic = 'Functions' THEN best_score END) AS functions,
         max(CASE WHEN topic = 'Conditional' THEN best_score END) AS conditional,
         max(CASE WHEN topic = 'Debugging' THEN best_score END) AS debugging,
         max(CASE WHEN topic = 'Loops' THEN best_score END) AS loops,
         max(CASE WHEN topic = 'Indexing' THEN best_score END) AS indexing,
         max(CASE WHEN topic = 'Plotting' THEN best_score END) AS plotting
  FROM bt GROUP BY course_id, file, email
), f AS (
  SELECT course_id, file,
         bool_or(topic = 'Functions') AS hf, bool_or(topic = 'Conditional') AS hc, bool_or(topic = 'Debugging') AS hd,
         bool_or(topic = 'Loops') AS hl, bool_or(topic = 'Indexing') AS hi, bool_or(topic = 'Plotting') AS hp
  FROM bt GROUP BY course_id, file
), r AS (
  SELECT course_id, email, student_num,
         row_number() OVER (PARTITION BY course_id, email ORDER BY row_no) AS rn
  FROM roster WHERE email IS NOT NULL
)
SELECT t.course_id, t.file, t.email,
       coalesce(s.functions, CASE WHEN f.hf THEN 0.0 END) AS functions,
       coalesce(s.conditional, CASE WHEN f.hc THEN 0.0 END) AS conditional,
       coalesce(s.debugging, CASE WHEN f.hd THEN 0.0 END) AS debugging,
       coalesce(s.loops, CASE WHEN f.hl THEN 0.0 END) AS loops,
       coalesce(s.indexing, CASE WHEN f.hi THEN 0.0 END) AS indexing,
       coalesce(s.plotting, CASE WHEN f.hp THEN 0.0 END) AS plotting,
       t.total, r.student_num AS student_number
FROM file_totals t
LEFT JOIN s ON s.course_id = t.course_id AND s.file = t.file AND s.email = t.email
LEFT JOIN f ON f.course_id = t.course_id AND f.file = t.file
LEFT JOIN r ON r.course_id = t.course_id AND r.email = t.email AND r.rn = 1
