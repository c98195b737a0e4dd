-- Gradebook assignment columns with id, posting label and points possible.
SELECT c.course_id, c.position, c.header,
       regexp_extract(c.header, '\(([0-9]{6})\)', 1) AS assignment_id,
       r0.cells[c.position + 1] AS posting,
       r1.cells[c.position + 1] AS points_text,
       CASE WHEN regexp_full_match(r1.cells[c.position + 1], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(r1.cells[c.position + 1] AS DOUBLE) END AS points_possible
FROM gradebook_columns c
LEFT JOIN gradebook r0 ON r0.course_id = c.course_id AND r0.row_no = 0
LEFT JOIN gradebook r1 ON r1.course_id = c.course_id AND r1.row_no = 1
WHERE regexp_matches(c.header, '\([0-9]{6}\)')
