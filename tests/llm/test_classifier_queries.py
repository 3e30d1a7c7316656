"""Test the quality and toxicity reports against held-out labels."""

import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketgauge.llm.labels import fold_id
from marketgauge.llm.queries import quality_scores, read_table, toxicity_scores

pytestmark = pytest.mark.parametrize(
    ("report", "label", "folds", "held_out", "cutoff"),
    [(quality_scores, "quality", 4, 2, 0.7), (toxicity_scores, "toxic", 5, 0, 0.5)],
)


def test_predicts_held_out_labels(
    spark, medium_dir, report, label, folds, held_out, cutoff
):
    predictions = report(spark, medium_dir).collect()
    assert len(predictions) == read_table(spark, medium_dir, "documents").count()
    for row in predictions:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % folds == held_out
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= cutoff)

    labels = dict(
        read_table(spark, medium_dir, "labels").select("doc_id", label).collect()
    )
    for true_label in 0, 1:
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == true_label
        ]
        assert sum(row.predicted == true_label for row in held_out_rows) > 0.85 * len(
            held_out_rows
        )


def test_held_out_labels_do_not_leak_into_scores(
    spark, tiny_dir, tmp_path, report, label, folds, held_out, cutoff
):
    (tmp_path / "documents.parquet").symlink_to(Path(tiny_dir, "documents.parquet"))
    flipped_label = F.when(fold_id(folds) == held_out, 1 - F.col(label)).otherwise(
        F.col(label)
    )
    labels = read_table(spark, tiny_dir, "labels").withColumn(label, flipped_label)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert set(report(spark, str(tmp_path)).collect()) == set(
        report(spark, tiny_dir).collect()
    )
