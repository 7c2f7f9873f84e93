WITH verdicts AS (
    SELECT question_uuid, author_uuid, any_value(assessor_status) AS verdict
    FROM cms_question_assessor_status
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY question_uuid, author_uuid
    HAVING count(DISTINCT assessor_status) = 1),
met AS (
    SELECT a.author_uuid AS author_a, b.author_uuid AS author_b, question_uuid,
           a.verdict AS verdict_a, b.verdict AS verdict_b
    FROM verdicts a JOIN verdicts b USING (question_uuid)
    WHERE a.author_uuid < b.author_uuid)
SELECT author_a, author_b, count(DISTINCT x.question_uuid) AS shared,
       count(DISTINCT x.question_uuid) FILTER (x.verdict_a = x.verdict_b) AS agreed,
       agreed / shared AS agreement,
       avg((x.verdict_a = y.verdict_b)::INTEGER) AS chance_agreement
FROM met x JOIN met y USING (author_a, author_b)
GROUP BY author_a, author_b
