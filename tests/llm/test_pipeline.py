"""The corpus in this file, including its low-quality text and PII, is synthetic test data."""

import pytest

import corpus_pipeline
from marketgauge.sources.scratch import stage
from marketgauge.sources.tables import output_table
from tests.llm.prose import replace_random_words, sorted_tuples, generate_prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus(frame, tmp_path):
    def write_corpus(texts, labels, benchmark_items):
        rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]
        tables = {
            "documents": frame(rows, DOCUMENTS_SCHEMA),
            "labels": frame(labels, "doc_id long, quality int"),
            "benchmark": frame(enumerate(benchmark_items), "item_id long, text string"),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path), tables["documents"]

    return write_corpus


def test_applies_all_stages_and_preserves_clean_documents(spark, corpus, draw):
    clean = {doc_id: generate_prose(draw, 150) for doc_id in range(60)}
    question = generate_prose(draw, 30)
    low_quality = {
        doc_id: generate_prose(draw, 150).replace(" ", " | ")
        for doc_id in range(100, 130)
    }
    duplicates = {200: clean[1], 201: replace_random_words(draw, clean[2], 1)}
    contaminated = {300: f"{generate_prose(draw, 100)} {question}"}
    prefix = generate_prose(draw, 150)
    with_pii = {400: f"{prefix} Write to jo@mail.example today."}
    labels = [
        (doc_id, int(doc_id in clean)) for doc_id in clean | low_quality if doc_id % 4
    ]
    source_dir, docs_df = corpus(
        (clean | low_quality | duplicates | contaminated | with_pii).items(),
        labels,
        [question],
    )

    masked = {400: f"{prefix} Write to [EMAIL] today."}
    remaining_by_stage = [
        duplicates | contaminated | with_pii,
        contaminated | with_pii,
        with_pii,
        masked,
    ]
    for (name, transform), remaining in zip(
        corpus_pipeline.STAGES[:-1], remaining_by_stage, strict=True
    ):
        input_df = docs_df
        docs_df = stage(transform(spark, docs_df, source_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        expected = [
            (doc_id, text, None, "web", len(text))
            for doc_id, text in (clean | remaining).items()
        ]
        assert sorted_tuples(docs_df.collect()) == sorted_tuples(expected)
    packed_rows = corpus_pipeline.pack_sequences(spark, docs_df, source_dir).collect()
    assert {row.doc_id for row in packed_rows} == {*clean, *with_pii}
    assert sorted_tuples(
        corpus_pipeline.run(spark, source_dir).collect()
    ) == sorted_tuples(packed_rows)


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, corpus, documents, draw
):
    source_dir, _ = corpus([], [(None, None)], [None, ""])
    long_text = generate_prose(draw, 50_000)
    docs_df = documents(
        [
            (1, None),
            (2, ""),
            (None, "no id"),
            (3, "twice"),
            (3, "twice"),
            (4, long_text),
        ]
    )
    for name, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, source_dir), name)
    first_pieces = docs_df.filter("piece = 0").select("doc_id").collect()
    assert sorted_tuples(first_pieces) == [(1,), (2,), (3,), (4,), (None,)]


def test_interrupted_run_resumes_from_failed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    source_dir, _ = corpus(
        [(1, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d")], [], []
    )
    started_stages, failing_stages = [], {2}

    def make_drop_stage(doc_id):
        def drop_document(spark, docs_df, source_dir):
            started_stages.append(doc_id)
            if doc_id in failing_stages:
                raise InterruptedError
            return docs_df.filter(~docs_df.doc_id.eqNullSafe(doc_id))

        return f"without_{doc_id}", drop_document

    def run_pipeline(run_id):
        started_stages.clear()
        return corpus_pipeline.write_stage_tables(
            spark, source_dir, str(tmp_path / "out"), run_id=run_id
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(1), make_drop_stage(2)]
    )
    with pytest.raises(InterruptedError):
        run_pipeline("monday")
    failing_stages.clear()
    expected_totals = [
        (0, "documents", 5, 4),
        (1, "without_1", 4, 3),
        (2, "without_2", 3, 2),
    ]
    assert run_pipeline("monday").collect() == expected_totals and started_stages == [2]
    for run_id, expected_stages in (
        ("monday", []),
        ("tuesday", [1, 2]),
        (None, [1, 2]),
        (None, [1, 2]),
    ):
        run_pipeline(run_id)
        assert started_stages == expected_stages


def test_cli_writes_table_for_each_stage(spark, corpus, tmp_path, capsys):
    source_dir, _ = corpus(
        [(1, "twice"), (2, "twice"), (3, "a question")], [], ["a question"]
    )
    corpus_pipeline.main(["--source", source_dir, "--output", str(tmp_path / "out")])
    tables = [
        output_table(spark, f"{source_dir}/out", name)
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [table.read().count() for table in tables] == [3, 2, 1, 1, 1]
    assert "near_duplicates" in capsys.readouterr().out


def test_empty_corpus_returns_no_sequences(spark, corpus):
    source_dir, _ = corpus([], [], [])
    assert corpus_pipeline.run(spark, source_dir).isEmpty()
