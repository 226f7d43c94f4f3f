WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
),
windows AS (
    SELECT *, row_number() OVER () AS window_no
    FROM (
        SELECT item_id, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS words
        FROM texts WHERE doc_id IS NULL AND len(words) > 0
    )
),
wanted AS (
    SELECT item_id, window_no, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM windows
),
found AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts WHERE doc_id IS NOT NULL
),
delays AS (SELECT unnest([0, 1, 2]) AS delay),
starts AS (
    SELECT DISTINCT doc_id, window_no, position - place - delay AS start
    FROM (FROM wanted QUALIFY row_number() OVER (PARTITION BY window_no ORDER BY len(word) DESC) = 1)
    JOIN found USING (word), delays
),
matches AS (
    SELECT doc_id, item_id, start, length, count(*) FILTER (delay = 0) = length AS exact
    FROM (SELECT *, start + place + delay AS position FROM starts JOIN wanted USING (window_no), delays)
    JOIN found USING (doc_id, word, position)
    GROUP BY doc_id, item_id, window_no, start, length
    HAVING count(DISTINCT place) = length
),
summary AS (
    SELECT doc_id, list_unique(flatten(list(range(start, start + length)) FILTER (exact))) AS n_hit,
           list_sort(list(DISTINCT item_id) FILTER (exact)) AS items, count(DISTINCT item_id) AS n_matched
    FROM matches GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0)::BIGINT AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_items > 0 AS contaminated,
       coalesce(n_matched, 0) - n_items AS n_near_items
FROM texts LEFT JOIN summary USING (doc_id) WHERE doc_id IS NOT NULL
