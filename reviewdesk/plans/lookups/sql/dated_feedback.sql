SELECT *, (created_at + INTERVAL 3 HOUR)::DATE AS day FROM cms_feedback
