SELECT uuid, created_at, row_number() OVER (ORDER BY created_at NULLS LAST, uuid) AS place
FROM cms_question
WHERE status IS NULL OR status NOT IN ('answered', 'failed', 'canceled')
