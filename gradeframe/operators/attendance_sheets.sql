-- Blank quiz sign-in rows per practical.
SELECT course_id, practical AS sheet, row_no, email, login, student_num_text, practical,
       '' AS present_text, '' AS time_out, '' AS comments
FROM class_list WHERE practical IS NOT NULL
