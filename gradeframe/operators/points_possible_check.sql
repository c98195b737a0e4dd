-- Assignments whose points possible cannot scale a fraction into points.
SELECT course_id, position, header, points_text FROM gradebook_assignments
WHERE points_possible IS NULL OR points_possible <= 0
