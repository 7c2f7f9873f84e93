-- uses: sheet_answers multi_task_questions
SELECT created_at, question_uuid, min(assignee) AS assignee,
       min(question_uuid) OVER (PARTITION BY created_at) AS shown_question_uuid
FROM sheet_answers JOIN multi_task_questions USING (question_uuid)
GROUP BY created_at, question_uuid
QUALIFY question_uuid != shown_question_uuid
