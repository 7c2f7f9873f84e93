-- uses: question_links_labels
SELECT q.*, assessing FROM cms_question q JOIN question_links_labels USING (uuid)
