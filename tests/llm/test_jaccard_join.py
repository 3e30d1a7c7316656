from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketgauge.llm import jaccard_join
from marketgauge.llm.jaccard_blocks import join_tiles
from marketgauge.llm.jaccard_join import drop_near_duplicates, similarity_groups
from marketgauge.llm.queries import read_table, similar_documents
from marketgauge.llm.set_relations import SkippingIndex
from marketgauge.operators.joins import MAX_BROADCAST_ROWS_SETTING
from tests.llm.prose import replace_random_words, sorted_tuples, generate_prose

COLUMNS = "doc_id", "n_shingles", "component_id", "n_links"
SETS = st.lists(st.frozensets(st.integers(0, 14), min_size=1), min_size=1, max_size=12)


def brute_force_components(docs, shingle_size, threshold_percent):
    shingle_sets = []
    for _, text in docs:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    components = [{index} for index in range(len(docs))]
    link_counts = [0] * len(docs)
    for i, j in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            link_counts[i] += 1
            link_counts[j] += 1
            for index in (merged := components[i] | components[j]):
                components[index] = merged
    for index, (doc_id, _) in enumerate(docs):
        component_id = min(
            {docs[member][0] for member in components[index]} - {None}, default=None
        )
        yield doc_id, len(shingle_sets[index]), component_id, link_counts[index]


@settings(deadline=None, max_examples=300)
@given(SETS, SETS, st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]))
def test_skipping_index_matches_brute_force(indexed_sets, probes, threshold):
    probes = [
        variant
        for probe in probes + indexed_sets
        for variant in (probe, probe | {7}, probe | {3})
    ]
    index = SkippingIndex(
        [np.array(sorted(tokens)) for tokens in indexed_sets], threshold
    )
    results = index.matches(np.array(sorted(tokens)) for tokens in probes)
    for probe, matches in zip(probes, results, strict=True):
        is_similar = [
            len(probe & tokens) >= threshold * len(probe | tokens)
            for tokens in indexed_sets
        ]
        assert matches.tolist() == np.flatnonzero(is_similar).tolist()


def test_positional_filter_skips_set_with_late_shared_token():
    early_overlap = np.arange(50, 60)
    late_overlap = np.arange(45, 55)
    assert SkippingIndex([late_overlap, early_overlap], Fraction(4, 5)).candidates(
        early_overlap
    ).tolist() == [1]


@pytest.mark.parametrize(
    ("size", "percent", "block_shingles", "broadcast_rows", "count_links"),
    [(3, 90, 2**18, 1000, True), (5, 80, 400, 0, True), (5, 80, 400, 1000, False)],
)
def test_groups_and_link_counts_match_brute_force(
    documents,
    draw,
    configure,
    size,
    percent,
    block_shingles,
    broadcast_rows,
    count_links,
):
    configure({MAX_BROADCAST_ROWS_SETTING: str(broadcast_rows)})
    base_text = generate_prose(draw, 160)
    shared_prefix = generate_prose(draw, 120)
    long_text = generate_prose(draw, 30_000)
    texts = [
        replace_random_words(draw, base_text, draw.randrange(6)) for _ in range(120)
    ]
    texts += [
        f"{shared_prefix} {generate_prose(draw, draw.randrange(40))}" for _ in range(40)
    ]
    texts.append(generate_prose(draw, 120))
    for _ in range(40):
        texts.append(replace_random_words(draw, texts[-1], 1))
    texts += [
        long_text,
        replace_random_words(draw, long_text, 50),
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB",
        "a",
        "É",
        "é",
    ]
    draw.shuffle(texts)
    docs = [
        *enumerate(texts),
        (None, base_text),
        (None, "no id"),
        (3, texts[3]),
        (4, "same id"),
    ]

    options = {
        "shingle_words": size,
        "threshold": percent / 100,
        "block_shingles": block_shingles,
    }
    groups_df = similarity_groups(documents(docs), count_links=count_links, **options)
    columns = COLUMNS if count_links else COLUMNS[:-1]
    expected = (
        row[: len(columns)] for row in brute_force_components(docs, size, percent)
    )
    assert sorted_tuples(groups_df.select(*columns).collect()) == sorted_tuples(
        expected
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_join_input_scales_linearly_for_large_near_duplicate_group(
    documents, draw, monkeypatch, count_links
):
    def join_tiles_spy(docs, assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return join_tiles(docs, assignments_df, *args)

    assignment_counts = []
    text = generate_prose(draw, 100)
    monkeypatch.setattr(jaccard_join, "join_tiles", join_tiles_spy)
    docs_df = documents([(doc_id, f"{text} visitor{doc_id}") for doc_id in range(3000)])
    actual = similarity_groups(
        docs_df, count_links=count_links, block_shingles=3000
    ).collect()
    assert {(row.component_id, row.group_size) for row in actual} == {(0, 3000)}
    assert not count_links or {row.n_links for row in actual} == {2999}
    assert sum(assignment_counts) < 3 * 3000


def test_similarity_threshold_is_inclusive(documents):
    docs = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h"),
    ]
    groups_df = similarity_groups(
        documents(docs), shingle_words=1, threshold=0.9, count_links=True
    )
    groups_df = groups_df.select(*COLUMNS)
    assert sorted_tuples(groups_df.collect()) == [
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 8, 3, 0),
    ]


def test_deduplication_keeps_one_row_per_group(documents, draw):
    text, duplicate_text, unique_text = (generate_prose(draw, 200) for _ in range(3))
    rows = [
        (5, text),
        (2, replace_random_words(draw, text, 1)),
        (None, text),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, unique_text),
    ]
    docs_df = documents([*rows, (9, None), (10, None), (11, "")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        2,
        7,
        8,
        9,
        10,
        11,
    ]


def test_empty_input_returns_no_rows(documents):
    assert drop_near_duplicates(documents([])).isEmpty()


def test_similar_documents_matches_brute_force(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    actual = similar_documents(spark, small_dir).collect()
    assert sorted_tuples(actual) == sorted_tuples(brute_force_components(docs, 3, 90))
