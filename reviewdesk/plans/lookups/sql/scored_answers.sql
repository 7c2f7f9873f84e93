SELECT question_uuid, s.assignee, assignee_role, s.created_at, correctness_score, design_score
FROM cms_question_status s JOIN cms_question ON uuid = question_uuid
WHERE s.status = 'answered' AND correctness_score IS NOT NULL
