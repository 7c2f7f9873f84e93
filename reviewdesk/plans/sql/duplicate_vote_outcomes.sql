-- uses: confirmed_duplicates
WITH tallies AS (
    SELECT query_question_uuid, document_question_uuid,
           count(*) FILTER (relevance = 1) AS yes_votes,
           count(*) FILTER (relevance = 0) AS no_votes,
           max(coalesce(vote_order, 1)) AS last_round,
           CASE WHEN count(c.query_question_uuid) > 0 THEN 'confirmed'
                WHEN bool_or(relevance = 1 AND coalesce(vote_order, 1) = 1) THEN 'overturned'
                WHEN no_votes > 0 THEN 'rejected'
                ELSE 'undecided' END AS outcome
    FROM cms_job_duplicate
    LEFT JOIN confirmed_duplicates c USING (query_question_uuid, document_question_uuid)
    WHERE query_question_uuid IS NOT NULL AND document_question_uuid IS NOT NULL
    GROUP BY 1, 2)
SELECT t.*, r.outcome AS reverse_outcome
FROM tallies t
LEFT JOIN tallies r ON r.query_question_uuid = t.document_question_uuid
                   AND r.document_question_uuid = t.query_question_uuid
