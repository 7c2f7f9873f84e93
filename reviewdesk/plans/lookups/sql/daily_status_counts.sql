-- uses: dated_statuses
SELECT day, assignee_role, status, count(*) AS changes FROM dated_statuses GROUP BY ALL
