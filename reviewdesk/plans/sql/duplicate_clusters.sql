-- uses: duplicate_links
WITH RECURSIVE reach (question_uuid, member) AS (
    SELECT src, src FROM duplicate_links WHERE src != dst
    UNION
    SELECT dst, member FROM reach JOIN duplicate_links ON src = question_uuid WHERE member < dst)
SELECT question_uuid, min(member) AS cluster_uuid,
       count(*) OVER (PARTITION BY min(member)) AS cluster_size
FROM reach
GROUP BY question_uuid
