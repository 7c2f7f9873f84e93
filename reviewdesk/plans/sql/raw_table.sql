SELECT * FROM cms_question
