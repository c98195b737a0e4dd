-- Students with quizzes of several courses in one slot, and the course's slots that they have free.
WITH held AS (
  SELECT DISTINCT g.student_num, g.course_id, s.slot
  FROM gradebook g JOIN student_slots s ON s.course_id = g.course_id AND s.row_no = g.row_no
  WHERE g.row_no >= 2 AND g.student_num IS NOT NULL AND s.slot IS NOT NULL
)
SELECT h.student_num, h.slot, h.course_id, list_sort(list(o.course_id)) AS other_courses,
       coalesce((SELECT list(f.slot ORDER BY f.slot) FROM (SELECT DISTINCT slot FROM timetable_slots t WHERE t.course_id = h.course_id AND slot IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM held b WHERE b.student_num = h.student_num AND b.slot = t.slot)) f), []) AS free_slots
FROM held h JOIN held o ON o.student_num = h.student_num AND o.slot = h.slot AND o.course_id <> h.course_id
GROUP BY h.student_num, h.slot, h.course_id
