-- uses: own_answers
SELECT assignee, day, count(DISTINCT question_uuid) AS answered,
       row_number() OVER (PARTITION BY day ORDER BY answered DESC, assignee) AS num
FROM own_answers
GROUP BY assignee, day
QUALIFY num <= 3
