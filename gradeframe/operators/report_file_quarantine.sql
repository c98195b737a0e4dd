-- Single-assignment report files rejected as a whole.
SELECT course_id, file, 'problem_reports' AS source,
       CASE WHEN bool_or(NOT coalesce(regexp_full_match(regexp_replace(pct, '%$', ''),
                                                         '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false))
            THEN 'bad score' ELSE 'repeated problem' END AS reason
FROM problem_reports p
GROUP BY course_id, file
HAVING bool_or(NOT coalesce(regexp_full_match(regexp_replace(pct, '%$', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false))
    OR EXISTS (SELECT 1 FROM problem_reports q WHERE q.course_id = p.course_id AND q.file = p.file
               GROUP BY q.email, q.problem_id HAVING count(*) > 1)
UNION ALL
SELECT DISTINCT course_id, file, 'total_reports', 'repeated login'
FROM (SELECT course_id, file, login FROM total_reports WHERE login IS NOT NULL
      GROUP BY course_id, file, login HAVING count(*) > 1)
