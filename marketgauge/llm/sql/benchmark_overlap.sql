WITH texts AS (
    SELECT id, is_item,
        regexp_extract_all(
            translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT item_id, true, text FROM benchmark
    )
), windows AS (
    SELECT id, is_item, size,
        unnest(range(len(words) - size + 1)) AS start,
        unnest([
            array_to_string(words[at_word + 1:at_word + size], ' ')
            FOR at_word IN range(len(words) - size + 1)
        ]) AS phrase
    FROM texts
    JOIN (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND size > 0)
        ON NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT found.id,
        list_unique(flatten(list(range(found.start, found.start + found.size)))) AS words_hit,
        list_sort(list_distinct(list(item.id::VARCHAR))) AS items
    FROM windows found
    JOIN windows item ON item.phrase = found.phrase AND item.is_item AND NOT found.is_item
    GROUP BY found.id
)
SELECT id AS doc_id,
    len(words) AS n_words,
    ifnull(words_hit, 0)::BIGINT AS n_hit,
    ifnull(len(items), 0) AS n_items,
    sha256(ifnull(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts
LEFT JOIN hits USING (id)
WHERE NOT is_item
