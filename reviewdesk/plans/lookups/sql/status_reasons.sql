SELECT status, lower(status_reason) AS reason, count(*) AS changes
FROM cms_question_status
WHERE reason IS NOT NULL
GROUP BY ALL
