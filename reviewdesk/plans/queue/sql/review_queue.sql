-- uses: queue_entries
SELECT * EXCLUDE (lane) FROM queue_entries ORDER BY priority, percent_assessed, num, assignee, uuid
