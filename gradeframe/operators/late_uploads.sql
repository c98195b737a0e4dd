-- Accepted quiz files first uploaded more than seven days after their slot ended.
WITH l AS (SELECT DISTINCT course_id, file, slot_end FROM land_quiz_attempts),
u AS (SELECT course_id, file, min(uploaded_at) AS first_upload, count(*) AS listings FROM export_files GROUP BY course_id, file)
SELECT l.course_id, l.file, l.slot_end, u.first_upload,
       date_diff('microsecond', l.slot_end, u.first_upload) / 1e6 / 3600 AS delay_hours, u.listings
FROM l JOIN u ON u.course_id = l.course_id AND u.file = l.file
WHERE u.first_upload > l.slot_end + INTERVAL 7 DAY
