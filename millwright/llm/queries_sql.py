"""DuckDB SQL for the text queries whose result SQL can state. The tests compare the two."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
worded AS MATERIALIZED (
    SELECT side, id, row_number() OVER () AS serial, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(13, len(words)) AS width FROM worded WHERE side = 'item' AND len(words) > 0),
runs AS (
    SELECT side, id, serial, width, unnest(range(1, len(words) - width + 2)) AS first,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM worded JOIN widths ON side = 'document' OR width = least(13, len(words))
),
hits AS (
    SELECT found.serial, item.id::VARCHAR AS item_id, unnest(range(found.first, found.first + found.width)) AS place
    FROM runs AS found JOIN runs AS item USING (run)
    WHERE found.side = 'document' AND item.side = 'item'
),
totals AS (
    SELECT serial, count(DISTINCT place) AS places, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY serial
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN totals USING (serial)
WHERE side = 'document'
"""
