-- uses: question_links_labels
SELECT user_id_external, user_type_external, user_link,
       first(link ORDER BY created_at DESC NULLS LAST, uuid) AS link
FROM cms_question JOIN question_links_labels USING (uuid)
WHERE user_id_external IS NOT NULL
GROUP BY ALL
