-- uses: review_worklist
WITH seats AS (
    SELECT name, row_number() OVER (ORDER BY name) AS seat, count(*) OVER () AS size
    FROM cms_user
    WHERE role = 'assessor' AND deleted_at IS NULL AND name IS NOT NULL
    GROUP BY name),
allowed AS (
    SELECT uuid, name, ((seat - position) % size + size) % size AS ahead
    FROM review_worklist, seats
    WHERE NOT EXISTS (
        FROM cms_question_status s
        WHERE s.question_uuid = uuid AND s.assignee = name
          AND status IN ('answered', 'failed', 'canceled')))
SELECT position, uuid, arg_min(name, ahead) AS assessor,
       coalesce(min(ahead), (SELECT count(*) FROM seats)) AS passed_on
FROM review_worklist LEFT JOIN allowed USING (uuid)
GROUP BY position, uuid
