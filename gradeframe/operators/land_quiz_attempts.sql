-- Typed attempts of every accepted quiz export file.
WITH files AS (
  SELECT course_id, file
  FROM parsed_quiz_rows
  GROUP BY course_id, file
  HAVING bool_and(name_ok) AND bool_and(score IS NOT NULL) AND bool_and(submitted IS NOT NULL)
), t AS (
  SELECT p.*, CAST(p.parts[1] AS INTEGER) AS day, CAST(p.parts[2] AS INTEGER) AS hour, p.parts[3] AS version
  FROM parsed_quiz_rows p JOIN files f ON f.course_id = p.course_id AND f.file = p.file
)
SELECT course_id, file, row_no, email, student, problem_id, title, score, submitted, day, hour, version,
       TIMESTAMP '2022-10-09 00:00:00' + to_days(CASE WHEN day = 1 THEN 8 ELSE day END) + to_hours(hour) AS slot_start,
       TIMESTAMP '2022-10-09 00:00:00' + to_days(CASE WHEN day = 1 THEN 8 ELSE day END) + to_hours(hour)
         + INTERVAL 1 HOUR AS slot_end
FROM t
