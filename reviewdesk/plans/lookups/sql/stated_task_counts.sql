-- uses: multi_task_questions
SELECT question_uuid AS uuid, note, TRY_CAST(regexp_extract(note, '\d+') AS INTEGER) AS tasks
FROM multi_task_questions
