-- uses: first_closings
SELECT uuid, asked_at + INTERVAL 1 HOUR AS due_at, closed_at
FROM first_closings
WHERE due_at < coalesce(closed_at, greatest((SELECT max(created_at) FROM cms_question),
                                            (SELECT max(created_at) FROM cms_question_status)))
