-- Gradebook students with roster email, student number text and practical.
SELECT g.course_id, g.row_no, r.email, g.login, CAST(g.student_num AS VARCHAR) AS student_num_text,
       CASE WHEN regexp_matches(g.section, 'F-(PRA[0-9]{4})-2022')
            THEN regexp_extract(g.section, 'F-(PRA[0-9]{4})-2022', 1) END AS practical
FROM gradebook g LEFT JOIN roster r ON r.course_id = g.course_id AND r.login = g.login
WHERE g.row_no >= 2
