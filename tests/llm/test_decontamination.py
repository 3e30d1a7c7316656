import re
from collections import defaultdict
from hashlib import sha256

import pytest

from marketgauge.llm.decontamination import drop_contaminated, find_contamination
from marketgauge.llm.queries import benchmark_overlap, read_table
from marketgauge.operators.joins import MAX_BROADCAST_ROWS_SETTING
from tests.llm.prose import sorted_tuples, generate_prose

ITEMS_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(docs, items, window):
    """Yield each document's ID, word count, matched word positions and matched item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = split(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_item_ids - {None}
        )


@pytest.mark.parametrize(("window", "gram"), [(10, 7), (6, 2), (4, 9)])
def test_finds_all_shared_ngrams_among_near_matches(
    documents, frame, draw, window, gram
):
    def generate_text(length):
        return "".join(
            draw.choice("aAb") + draw.choice([" ", ", ", "\n"]) for _ in range(length)
        )

    items = [
        (item_id, generate_text(length))
        for item_id, length in enumerate([30, 14, 11, 10, 9, 8, 7])
    ]
    items += [
        (7, None),
        (8, "..."),
        (None, "é ü"),
        (9, "alone"),
        (9, "other"),
        items[0],
    ]
    docs = [(doc_id, generate_text(draw.randrange(60))) for doc_id in range(80)]
    docs += [
        (80, None),
        (81, ""),
        (None, "x é ü"),
        (82, "Alone, other"),
        (83, generate_text(30_000)),
    ]
    docs += [docs[5], (5, items[1][1])]

    contamination_df = find_contamination(
        documents(docs), frame(items, ITEMS_SCHEMA), window=window, gram=gram
    )
    rows = contamination_df.collect()
    assert all(
        row.n_hit == sum(end - start for start, end in row.spans) for row in rows
    )
    assert sorted_tuples(
        (
            row.doc_id,
            row.n_words,
            [pos for span in row.spans for pos in range(*span)],
            row.item_ids,
        )
        for row in rows
    ) == sorted_tuples(brute_force_contamination(docs, items, window))


@pytest.mark.parametrize("broadcast_rows", ["0", "100"])
def test_drops_documents_with_ten_word_overlap_but_not_nine(
    documents, frame, draw, configure, broadcast_rows
):
    configure({MAX_BROADCAST_ROWS_SETTING: broadcast_rows})
    item_text = generate_prose(draw, 80)
    overlap_9, overlap_10 = (
        f"start {' '.join(item_text.split()[3 : 3 + count])} end" for count in (9, 10)
    )
    docs_df = documents(
        [
            (1, overlap_9),
            (2, overlap_10),
            (2, "same id, other text"),
            (None, overlap_10),
            (3, None),
        ]
    )
    clean_df = drop_contaminated(docs_df, frame([(1, item_text)], ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert sorted_tuples(clean_df.select("doc_id", "text").collect()) == [
        (1, overlap_9),
        (2, "same id, other text"),
        (3, None),
    ]


def test_empty_tables(documents, frame):
    assert find_contamination(
        documents([]), frame([(1, "a b")], ITEMS_SCHEMA)
    ).isEmpty()
    contamination_df = find_contamination(
        documents([(1, "a b")]), frame([], ITEMS_SCHEMA)
    )
    assert sorted_tuples(contamination_df.collect()) == [(1, 2, 0, [], [])]


def test_benchmark_overlap_matches_brute_force(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    items = read_table(spark, small_dir, "benchmark").collect()
    expected = []
    for doc_id, word_count, positions, item_ids in brute_force_contamination(
        docs, items, 10
    ):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (doc_id, word_count, len(positions), len(item_ids), digest, bool(positions))
        )
    assert any(row[-1] for row in expected)
    assert sorted_tuples(
        benchmark_overlap(spark, small_dir).collect()
    ) == sorted_tuples(expected)
