-- Invite list per course and quiz slot, emails in gradebook order.
SELECT course_id, slot, count(*) AS students,
       coalesce(string_agg(email, ', ' ORDER BY row_no, email), '') AS emails
FROM student_slots WHERE slot IS NOT NULL GROUP BY course_id, slot
