-- Each class-list student with the quiz slot of their practical.
SELECT c.course_id, c.row_no, c.email, c.login, c.practical, s.slot
FROM class_list c LEFT JOIN timetable_slots s ON s.course_id = c.course_id AND s.practical = c.practical
