-- Practicals with students but no usable slot, or listed more than once.
WITH c AS (SELECT course_id, practical, count(*) AS students FROM class_list WHERE practical IS NOT NULL
           GROUP BY course_id, practical),
t AS (SELECT course_id, practical, count(slot) AS usable, count(*) AS listed, count(DISTINCT slot) AS slots
      FROM timetable_slots GROUP BY course_id, practical)
SELECT * FROM (
  SELECT c.course_id, c.practical,
         CASE WHEN coalesce(t.usable, 0) = 0 THEN 'no slot' WHEN t.listed >= 2 THEN 'listed twice' END AS status,
         c.students, coalesce(t.slots, 0) AS slots
  FROM c LEFT JOIN t ON t.course_id = c.course_id AND t.practical = c.practical
) WHERE status IS NOT NULL
