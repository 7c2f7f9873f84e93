-- uses: question_links_labels
SELECT date_trunc('month', created_at + INTERVAL 3 HOUR)::DATE AS month, assessing,
       count(*) AS questions
FROM cms_question JOIN question_links_labels USING (uuid)
GROUP BY ALL
