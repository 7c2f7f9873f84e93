-- uses: dated_statuses
SELECT assignee, day, count(*) AS events,
       count(*) FILTER (status = 'answered') AS answered,
       count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status = 'canceled') AS canceled,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM dated_statuses
WHERE assignee IS NOT NULL AND day IS NOT NULL
GROUP BY assignee, day
