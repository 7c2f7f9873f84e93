-- uses: question_links_labels
SELECT q.*, link, user_link AS "user" FROM cms_question q JOIN question_links_labels USING (uuid)
