-- Students who cannot be invited for lack of a roster email.
SELECT course_id, row_no, login, practical, slot FROM student_slots WHERE email IS NULL
