-- uses: counted_complaints
SELECT uuid, max(created_at) AS created_at FROM counted_complaints GROUP BY uuid
