-- Quiz slots with the practicals sharing them and how many students sit them.
WITH s AS (SELECT course_id, slot, list_sort(list(DISTINCT practical)) AS practicals FROM timetable_slots
           WHERE slot IS NOT NULL GROUP BY course_id, slot)
SELECT s.course_id, s.slot, s.practicals,
       (SELECT count(*) FROM student_slots x WHERE x.course_id = s.course_id AND x.slot = s.slot) AS students,
       (SELECT count(email) FROM student_slots x WHERE x.course_id = s.course_id AND x.slot = s.slot) AS with_email
FROM s
