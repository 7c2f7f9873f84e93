-- uses: troubled_questions assessed_direct assessed_extended
SELECT selection, count(uuid) AS questions,
       count(*) FILTER (uuid IN (FROM assessed_direct)) AS reviewed,
       count(*) FILTER (uuid IN (FROM assessed_extended EXCEPT FROM assessed_direct))
           AS duplicate_reviewed
FROM (VALUES ('popular'), ('troubled')) selections (selection)
LEFT JOIN (SELECT 'popular' AS selection, uuid FROM cms_question WHERE popularity > 0
           UNION ALL
           SELECT 'troubled', question_uuid FROM troubled_questions) USING (selection)
GROUP BY selection
