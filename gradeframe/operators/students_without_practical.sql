-- Gradebook students whose section names no practical.
SELECT course_id, row_no, login, section FROM gradebook
WHERE row_no >= 2 AND NOT coalesce(regexp_matches(section, 'F-(PRA[0-9]{4})-2022'), false)
