-- uses: distinct_reviews
SELECT author_uuid, question_uuid,
       row_number() OVER (PARTITION BY author_uuid
                          ORDER BY popularity DESC NULLS FIRST, question_uuid) AS num
FROM distinct_reviews JOIN cms_question ON uuid = question_uuid
WHERE author_uuid IS NOT NULL
GROUP BY author_uuid, question_uuid, popularity
QUALIFY 10 * (num - 1) < count(*) OVER (PARTITION BY author_uuid)
