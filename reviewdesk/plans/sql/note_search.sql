-- uses: answer_notes question_links_labels
SELECT created_at, link, assignee, note, '' AS "count", user_link AS "user", '' AS how_solved,
       assessor, assessing
FROM answer_notes JOIN question_links_labels ON uuid = question_uuid
WHERE contains(note, 'many')
QUALIFY row_number() OVER (PARTITION BY created_at
                           ORDER BY question_uuid, assignee, note, assessor) = 1
