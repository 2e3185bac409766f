-- Every window of every document, looked up among the windows of the items.
WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
items AS (
    SELECT row_number() OVER () AS item, item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
    FROM benchmark
    WHERE len(words) > 0
),
item_windows AS (
    SELECT item, item_id, width, unnest(range(len(words) - width + 1)) AS there,
        unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM items
),
doc_windows AS (
    SELECT doc, unnest(range(len(words) - width + 1)) AS here,
        unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM items)
),
hits AS (SELECT * FROM doc_windows JOIN item_windows USING (phrase)),
aligned AS (
    SELECT doc, item, width, here - there AS shift,
        here - row_number() OVER (PARTITION BY doc, item, here - there ORDER BY here) AS run
    FROM hits
),
longest AS (
    SELECT doc, max(words) AS longest_match
    FROM (SELECT doc, count(*) + width - 1 AS words FROM aligned GROUP BY doc, item, width, shift, run)
    GROUP BY doc
),
covered AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS ids
    FROM (SELECT doc, item_id, unnest(range(here, here + width)) AS word FROM hits)
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256, covered.doc IS NOT NULL AS contaminated,
    coalesce(longest_match, 0) AS longest_match
FROM docs
LEFT JOIN covered USING (doc)
LEFT JOIN longest USING (doc)
