SELECT * FROM cms_feedback WHERE user_input ILIKE '%wrong%'
