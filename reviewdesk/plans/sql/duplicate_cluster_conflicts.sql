-- uses: duplicate_vote_outcomes duplicate_clusters
SELECT query_question_uuid, document_question_uuid, a.cluster_uuid, a.cluster_size,
       count(*) OVER (PARTITION BY a.cluster_uuid) AS cluster_conflicts
FROM duplicate_vote_outcomes
JOIN duplicate_clusters a ON a.question_uuid = query_question_uuid
JOIN duplicate_clusters b ON b.question_uuid = document_question_uuid
WHERE no_votes > 0 AND outcome != 'confirmed'
  AND a.cluster_uuid = b.cluster_uuid AND a.question_uuid != b.question_uuid
