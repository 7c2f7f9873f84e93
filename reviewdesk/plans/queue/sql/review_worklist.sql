-- uses: queue_entries
SELECT row_number() OVER (ORDER BY min(place)) AS position, uuid,
       arg_min(assignee, place) AS assignee, arg_min(priority, place) AS priority,
       count(*) AS entries, string_agg(DISTINCT lane, ',' ORDER BY lane) AS lanes
FROM (
    SELECT *, row_number() OVER (ORDER BY priority, percent_assessed, num, assignee, uuid) AS place
    FROM queue_entries)
GROUP BY uuid
