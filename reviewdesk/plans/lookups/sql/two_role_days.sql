-- uses: own_answers
SELECT assignee, day,
       count(DISTINCT question_uuid) FILTER (assignee_role = 'methodist') AS as_methodist,
       count(DISTINCT question_uuid) FILTER (assignee_role = 'operator') AS as_operator
FROM own_answers
GROUP BY assignee, day
HAVING as_methodist > 0 AND as_operator > 0
