-- One row per rule reason of each flagged attempt.
SELECT course_id, file, row_no, student, email, CAST(student_num AS VARCHAR) AS student_num_text,
       unnest(reasons) AS reason, submitted, pct, title, assignment_title, present, cutoff,
       CASE WHEN submitted > cutoff THEN date_diff('microsecond', cutoff, submitted) / 1e6 END AS seconds_past_due
FROM flagged_attempts
WHERE len(reasons) > 0
