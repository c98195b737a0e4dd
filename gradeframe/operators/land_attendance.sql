-- Typed attendance marks of every sheet.
SELECT course_id, sheet, row_no, email, login, CAST(student_num AS VARCHAR) AS student_num_text,
       coalesce(TRY_CAST(present_text AS DOUBLE) = 1 OR lower(present_text) = 'true'
                OR starts_with(present_text, 'y') OR starts_with(present_text, 'Y'), false) AS present,
       time_out, coalesce(regexp_full_match(time_out, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false) AS time_out_ok,
       comments
FROM attendance
