-- uses: note_search
WITH lines AS (
    SELECT sheet_id, created_at, link, "count", how_solved,
           (SELECT min(a.created_at) FROM note_search a
            WHERE a.link = trim(l.link, ' ')
              AND l.created_at IN (a.created_at, date_trunc('second', a.created_at),
                                   date_trunc('minute', a.created_at))) AS answered_at,
           if(regexp_full_match("count", ' *[0-9]{1,4} *'), TRY_CAST("count" AS INTEGER), NULL) AS tasks
    FROM filled_sheet l
)
SELECT l.* EXCLUDE (tasks), assignee, tasks,
       CASE WHEN answered_at IS NULL THEN 'unmatched'
            WHEN coalesce(trim(l."count", ' '), '') = '' THEN 'blank'
            WHEN tasks IS NULL THEN 'unreadable'
            WHEN count(DISTINCT tasks) OVER (PARTITION BY answered_at) > 1 THEN 'disputed'
            ELSE 'ok' END AS verdict
FROM lines l LEFT JOIN note_search a ON a.created_at = answered_at
UNION ALL
SELECT NULL, NULL, link, NULL, NULL, created_at, assignee, NULL, 'missing'
FROM note_search a
WHERE NOT EXISTS (FROM lines WHERE answered_at = a.created_at)
