-- uses: own_answers
SELECT d.assignee, d.day,
       count(DISTINCT question_uuid) FILTER (a.day = d.day) AS answered,
       count(DISTINCT question_uuid) FILTER (a.day < d.day) AS answered_before
FROM (SELECT DISTINCT assignee, day FROM own_answers) d
JOIN own_answers a ON a.assignee = d.assignee AND a.day BETWEEN d.day - 15 AND d.day
GROUP BY ALL
