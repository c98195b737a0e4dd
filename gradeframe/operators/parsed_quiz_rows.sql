-- Every quiz export row with its parsed score, time and export-name parts (helper, no rows dropped).
SELECT q.*,
       string_split(q.file, '.') AS parts,
       len(string_split(q.file, '.')) >= 3
         AND regexp_full_match(coalesce(string_split(q.file, '.')[1], ''), '[0-9]+')
         AND regexp_full_match(coalesce(string_split(q.file, '.')[2], ''), '[0-9]+')
         AND coalesce(string_split(q.file, '.')[3] IN ('1', '2', '3'), false) AS name_ok,
       CASE WHEN regexp_full_match(regexp_replace(q.pct, '%$', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(regexp_replace(q.pct, '%$', '') AS DOUBLE) / 100 END AS score,
       CASE WHEN length(q.submitted_text) >= 4
             AND regexp_full_match(left(q.submitted_text, length(q.submitted_text) - 4),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(left(q.submitted_text, length(q.submitted_text) - 4) AS TIMESTAMP) END AS submitted
FROM quiz_submissions q
