-- uses: staff_tenures
SELECT *
FROM cms_question_status s
WHERE assignee IS NOT NULL AND created_at IS NOT NULL
  AND NOT EXISTS (FROM staff_tenures t
                  WHERE t.assignee = s.assignee AND created_at BETWEEN valid_from AND valid_to)
