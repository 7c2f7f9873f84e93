-- uses: queue_entries
SELECT lane, e.assignee, count(*) AS entries, count(DISTINCT uuid) AS questions,
       count(DISTINCT uuid) FILTER (lanes = 1) AS only_here,
       min(created_at) AS oldest_question_at
FROM (SELECT *, count(DISTINCT lane) OVER (PARTITION BY uuid) AS lanes FROM queue_entries) e
LEFT JOIN cms_question USING (uuid)
GROUP BY lane, e.assignee
