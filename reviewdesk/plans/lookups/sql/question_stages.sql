SELECT uuid,
       CASE WHEN status IS NULL THEN NULL
            WHEN status IN ('failed', 'canceled') THEN 'given up'
            WHEN status = 'answered' THEN 'answered'
            WHEN status = 'new' THEN 'received'
            ELSE 'in work' END AS stage
FROM cms_question
