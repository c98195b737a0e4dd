-- Section code and day.hour quiz slot of every timetable row.
WITH t AS (
  SELECT course_id, row_no, substr(section, 1, 7) AS practical, substr(day_text, 1, 1) AS day,
         CASE WHEN regexp_full_match(time_text, '(0?[1-9]|1[0-2]):([0-5][0-9]) ([AaPp][Mm])')
              THEN CAST(regexp_extract(time_text, '^([0-9]+):', 1) AS INTEGER) % 12
                   + CASE WHEN upper(right(time_text, 2)) = 'PM' THEN 12 ELSE 0 END END AS hour
  FROM timetable
)
SELECT course_id, row_no, practical, day, hour, day || '.' || CAST(hour AS VARCHAR) AS slot FROM t
