-- Joins on every shingle, which only small tables with unique ids allow.
WITH RECURSIVE sets AS (
    SELECT doc_id,
        list_distinct([
            array_to_string(words[start + 1:start + 3], ' ')
            FOR start IN range(greatest(len(words) - 2, least(len(words), 1)))
        ]) AS shingles
    FROM (
        SELECT doc_id,
            regexp_extract_all(
                translate(
                    ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
                ),
                '[^\x20\x09-\x0D]+'
            ) AS words
        FROM documents
    )
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT own.doc_id, other.doc_id AS partner
    FROM members own
    JOIN members other ON other.shingle = own.shingle AND other.doc_id <> own.doc_id
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 90 * (own.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS target FROM sets
    UNION
    SELECT links.doc_id, target FROM links JOIN reached ON reached.doc_id = links.partner
)
SELECT doc_id,
    len(shingles) AS n_shingles,
    (SELECT min(target) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
