-- Fifteen equal-width bins of file-by-student totals per course (brute force over bins).
WITH r AS (
  SELECT course_id,
         CASE WHEN min(total) = max(total) THEN min(total) - 0.5 ELSE min(total) END AS lo,
         CASE WHEN min(total) = max(total) THEN max(total) + 0.5 ELSE max(total) END AS hi
  FROM file_totals GROUP BY course_id
), b AS (
  SELECT r.course_id, r.lo, (r.hi - r.lo) / 15 AS w, i AS bin FROM r, range(1, 16) t(i)
), v AS (
  SELECT t.course_id, t.total,
         coalesce(min(b.bin) FILTER (WHERE t.total < b.lo + b.bin * b.w), 15) AS bin
  FROM file_totals t JOIN b ON b.course_id = t.course_id
  GROUP BY t.course_id, t.file, t.email, t.total
)
SELECT b.course_id, CAST(b.bin AS INTEGER) AS bin, b.lo + (b.bin - 1) * b.w AS bin_lo, b.lo + b.bin * b.w AS bin_hi,
       (SELECT count(*) FROM v WHERE v.course_id = b.course_id AND v.bin = b.bin) AS n
FROM b
