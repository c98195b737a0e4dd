-- Students who submitted to a quiz file of another slot than their own.
WITH own AS (SELECT course_id, email, list_sort(list(DISTINCT slot)) AS own_slots FROM student_slots
             WHERE email IS NOT NULL AND slot IS NOT NULL GROUP BY course_id, email),
f AS (SELECT DISTINCT course_id, email, file, CAST(day AS VARCHAR) || '.' || CAST(hour AS VARCHAR) AS file_slot
      FROM land_quiz_attempts WHERE email IS NOT NULL)
SELECT f.course_id, f.email, f.file, f.file_slot, own.own_slots
FROM f JOIN own ON own.course_id = f.course_id AND own.email = f.email
WHERE NOT list_contains(own.own_slots, f.file_slot)
