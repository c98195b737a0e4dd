-- Mean score per canonical topic per course, from the topic matrix.
WITH l AS (
  SELECT course_id, 'functions' AS topic, functions AS v FROM quiz_topic_matrix
  UNION ALL SELECT course_id, 'conditional', conditional FROM quiz_topic_matrix
  UNION ALL SELECT course_id, 'debugging', debugging FROM quiz_topic_matrix
  UNION ALL SELECT course_id, 'loops', loops FROM quiz_topic_matrix
  UNION ALL SELECT course_id, 'indexing', indexing FROM quiz_topic_matrix
  UNION ALL SELECT course_id, 'plotting', plotting FROM quiz_topic_matrix
)
SELECT course_id, topic, count(*) AS students, avg(v) AS mean_score,
       count(*) FILTER (WHERE v = 0) / count(*) AS zero_share
FROM l WHERE v IS NOT NULL GROUP BY course_id, topic
