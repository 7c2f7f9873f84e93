-- uses: question_links_labels
SELECT author_uuid, u.name AS assessor, count(*) AS reviewed,
       count(*) FILTER (assessing = 'checked') AS checked,
       count(*) FILTER (assessing = 'edited') AS edited,
       avg(correctness_score) AS mean_correctness,
       count(a.assignee) AS self_reviewed
FROM (
    SELECT DISTINCT author_uuid, question_uuid
    FROM cms_question_assessor_status
    WHERE COLUMNS(*) IS NOT NULL) r
LEFT JOIN cms_user u ON u.uuid = author_uuid
LEFT JOIN cms_question q ON q.uuid = r.question_uuid
LEFT JOIN question_links_labels l ON l.uuid = r.question_uuid
LEFT JOIN (
    SELECT DISTINCT question_uuid, assignee FROM cms_question_status WHERE status = 'answered') a
    ON a.question_uuid = r.question_uuid AND a.assignee = u.name
GROUP BY author_uuid, u.name
