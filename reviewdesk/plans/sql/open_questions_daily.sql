-- uses: first_closings
WITH lives AS (
    SELECT (asked_at + INTERVAL 3 HOUR)::DATE AS opens,
           (closed_at + INTERVAL 3 HOUR)::DATE AS closes
    FROM first_closings),
calendar AS (
    SELECT unnest(generate_series(min(opens), max(greatest(opens, closes)), INTERVAL 1 DAY))::DATE
               AS day
    FROM lives)
SELECT day, count(*) FILTER (opens = day) AS opened, count(*) FILTER (closes = day) AS closed,
       count(*) FILTER (opens <= day AND (closes IS NULL OR closes > day)) AS open_at_end
FROM calendar, lives
GROUP BY day
