SELECT * FROM cms_feedback WHERE score = 0 AND comment_group IS DISTINCT FROM 'Too late'
