-- uses: counted_complaints assessed_extended
SELECT uuid, min(created_at) AS first_at, max(created_at) AS latest_at
FROM counted_complaints
WHERE uuid NOT IN (FROM assessed_extended)
GROUP BY uuid
