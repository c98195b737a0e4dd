-- Attempts submitted before their slot began.
SELECT course_id, file, row_no, email, submitted, date_diff('microsecond', submitted, slot_start) / 1e6 AS seconds_early
FROM land_quiz_attempts WHERE submitted < slot_start
