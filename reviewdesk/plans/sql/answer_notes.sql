-- uses: sheet_answers message_notes
SELECT s.created_at, question_uuid, s.assignee, note, u.name AS assessor,
       user_id_external, user_type_external, correctness_score + design_score AS score_sum
FROM sheet_answers s
JOIN message_notes USING (question_uuid)
LEFT JOIN cms_question_assessor_status USING (question_uuid)
JOIN cms_question q ON q.uuid = question_uuid
LEFT JOIN cms_user u ON u.uuid = author_uuid
