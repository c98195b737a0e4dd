-- Share of students marked present on each practical's attendance sheet.
SELECT course_id, sheet, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(TRY_CAST(present_text AS DOUBLE) = 1 OR lower(present_text) = 'true'
                                       OR starts_with(present_text, 'y') OR starts_with(present_text, 'Y'), false))
         AS present,
       count(time_out) AS signed_out,
       count(*) FILTER (WHERE coalesce(TRY_CAST(present_text AS DOUBLE) = 1 OR lower(present_text) = 'true'
                                       OR starts_with(present_text, 'y') OR starts_with(present_text, 'Y'), false))
         / count(*) AS rate
FROM attendance GROUP BY course_id, sheet
