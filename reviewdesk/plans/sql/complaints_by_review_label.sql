-- uses: question_links_labels
SELECT user_type_external, assessing, count(DISTINCT uuid) AS questions,
       count(DISTINCT uuid) FILTER (score IS NOT NULL) AS rated,
       count(DISTINCT uuid) FILTER (score = 0) AS complained,
       complained / nullif(rated, 0) AS complaint_rate
FROM cms_question
JOIN question_links_labels USING (uuid)
LEFT JOIN cms_feedback ON cms_question_uuid = uuid
GROUP BY user_type_external, assessing
