SELECT * FROM cms_question_status WHERE status = 'failed' OR status = 'canceled'
