WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, width, words[start:start + width - 1] AS phrase
    FROM (SELECT *, least(10, len(words)) AS width, unnest(range(1, len(words) - width + 2)) AS start
          FROM split WHERE is_item AND len(words) > 0)
), ahead AS (
    SELECT id, start,
           list(word) OVER (PARTITION BY id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
               AS words
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS start
          FROM split WHERE NOT is_item)
), hits AS (
    SELECT id, CAST(item_id AS VARCHAR) AS item_id, unnest(range(start, start + width)) AS place
    FROM ahead
    JOIN item_windows ON words[1] = phrase[1] AND words[1:width] = phrase
), summed AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(summed.n_hit, 0) AS n_hit,
       coalesce(summed.n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       summed.n_hit IS NOT NULL AS contaminated
FROM split
LEFT JOIN summed USING (id)
WHERE NOT is_item
