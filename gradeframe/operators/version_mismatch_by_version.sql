-- Attempts reaching the version check, and mismatches, per course and version.
SELECT course_id, version, count(*) AS checked,
       count(*) FILTER (WHERE list_contains(reasons, 'Quiz version mismatch')) AS mismatched,
       count(DISTINCT email) FILTER (WHERE list_contains(reasons, 'Quiz version mismatch')) AS students_mismatched
FROM flagged_attempts
WHERE NOT late AND present
GROUP BY course_id, version
