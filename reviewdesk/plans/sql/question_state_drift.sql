-- uses: logged_states assessed_direct
SELECT uuid, 'status_differs' AS finding, q.status AS own_value, l.status AS logged_value
FROM cms_question q JOIN logged_states l ON question_uuid = uuid
WHERE q.status IS DISTINCT FROM l.status
UNION ALL
SELECT uuid, 'assignee_differs', q.assignee, l.assignee
FROM cms_question q JOIN logged_states l ON question_uuid = uuid
WHERE q.assignee IS DISTINCT FROM l.assignee
UNION ALL
SELECT uuid, 'no_log', NULL, NULL
FROM cms_question WHERE uuid NOT IN (SELECT question_uuid FROM logged_states)
UNION ALL
SELECT uuid, if(correctness_score IS NULL, 'reviewed_not_scored', 'scored_not_reviewed'), NULL, NULL
FROM cms_question WHERE (correctness_score IS NULL) = (uuid IN (FROM assessed_direct))
