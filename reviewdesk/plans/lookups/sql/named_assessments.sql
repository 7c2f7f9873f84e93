SELECT author_uuid, question_uuid, assessor_status,
       (SELECT name FROM cms_user WHERE uuid = author_uuid) AS assessor
FROM cms_question_assessor_status
