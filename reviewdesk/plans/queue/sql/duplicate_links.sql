-- uses: confirmed_duplicates
SELECT query_question_uuid AS src, document_question_uuid AS dst FROM confirmed_duplicates
UNION
SELECT document_question_uuid, query_question_uuid FROM confirmed_duplicates
