-- Deadline, attendance and version rules on every landed attempt (grace 0, both rules enforced).
SELECT course_id, file, row_no, email, problem_id, score, submitted, present, student_num, time_out, cutoff,
       kept, reasons
FROM flagged_attempts
