WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
failures AS (
    SELECT part, quality = 1 AS is_good, toxic = 1 AS is_toxic,
           if(len(words) < 50, 'A', '')
           || if(100 * len(list_distinct(words)) < 65 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, step::INT AS step,
           filter_order[step] AS letter
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5),
fates AS (
    SELECT *, coalesce(list_position(
               [contains(failed, filter_order[n]) FOR n IN range(1, 6)], true), 6) AS removed_at
    FROM failures, steps)
SELECT part, filter_order, step,
       count(*) FILTER (removed_at > step) AS kept,
       count(*) FILTER (removed_at = step) AS removed,
       count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (removed_at = step AND is_good) AS good_lost,
       count(*) FILTER (removed_at = step AND is_toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step, letter
