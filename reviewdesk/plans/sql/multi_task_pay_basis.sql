-- uses: dated_statuses multi_task_questions question_links_labels
SELECT assignee, date_trunc('month', day)::DATE AS month,
       count(DISTINCT uuid) AS answered,
       count(DISTINCT m.question_uuid) AS multi_task,
       count(DISTINCT m.question_uuid) FILTER (assessing = 'checked') AS checked,
       count(DISTINCT m.question_uuid) FILTER (assessing = 'edited') AS edited,
       count(DISTINCT m.question_uuid) FILTER (assessing = '-') AS unchecked
FROM dated_statuses s
JOIN question_links_labels ON uuid = s.question_uuid
LEFT JOIN multi_task_questions m ON m.question_uuid = uuid
WHERE own_answer AND assignee_role = 'methodist' AND assignee IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
