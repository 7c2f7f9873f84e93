-- uses: dated_statuses multi_task_questions
SELECT DISTINCT question_uuid, assignee, created_at, note, matching_notes
FROM dated_statuses JOIN multi_task_questions USING (question_uuid)
WHERE own_answer AND assignee_role = 'methodist' AND assignee IS NOT NULL AND day IS NOT NULL
