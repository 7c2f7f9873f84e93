-- uses: dated_statuses
SELECT assignee, day
FROM dated_statuses
WHERE assignee IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (status IN ('answered', 'failed', 'canceled')) = 0
