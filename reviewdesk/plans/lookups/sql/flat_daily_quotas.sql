-- uses: own_answers
SELECT assignee, day, count(DISTINCT question_uuid) AS total_solved,
       (2 * total_solved + 4) // 5 AS need_check
FROM own_answers
GROUP BY assignee, day
