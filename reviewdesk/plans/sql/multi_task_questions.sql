-- uses: message_notes
SELECT question_uuid, arg_min(note, position) AS note, count(*)::INTEGER AS matching_notes
FROM message_notes
WHERE contains(note, 'many')
GROUP BY question_uuid
