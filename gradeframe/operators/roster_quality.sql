-- Per-course roster data-quality counts.
SELECT course_id, count(*) AS rows, count(DISTINCT login) AS logins,
       (SELECT count(*) FROM (SELECT login FROM roster r2 WHERE r2.course_id = r.course_id GROUP BY login
                              HAVING count(*) >= 2)) AS repeated_logins,
       count(*) FILTER (WHERE email IS NULL) AS null_emails,
       count(*) FILTER (WHERE email <> lower(email)) AS cased_emails,
       count(*) FILTER (WHERE student_num IS NULL) AS students_no_number
FROM roster r GROUP BY course_id
