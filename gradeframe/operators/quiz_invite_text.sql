-- The invite block of each quiz slot: banner, then emails in the order of gradebook and roster.
WITH listed AS (
  SELECT g.course_id, s.slot, g.row_no, r.row_no AS roster_row, r.email
  FROM gradebook g
  JOIN timetable_slots s ON s.course_id = g.course_id AND s.slot IS NOT NULL
   AND s.practical = CASE WHEN regexp_matches(g.section, 'F-(PRA[0-9]{4})-2022') THEN regexp_extract(g.section, 'F-(PRA[0-9]{4})-2022', 1) END
  LEFT JOIN roster r ON r.course_id = g.course_id AND r.login = g.login
  WHERE g.row_no >= 2
)
SELECT course_id, slot,
       chr(10) || chr(10) || repeat('-', 24) || chr(10) || course_id || ' - QUIZ ' || slot || chr(10) || chr(10) || repeat('-', 24) || chr(10)
       || coalesce(string_agg(email, ', ' ORDER BY row_no, roster_row) FILTER (email IS NOT NULL), '') || chr(10) || chr(10) AS text
FROM listed GROUP BY course_id, slot
