"""Transform raw documents into packed training sequences in five stages.

Each stage reads the previous stage's full output back from Parquet, so losing an executor only
requires recomputing the current stage. All stages but the last preserve the document schema.

``run`` retains only the final result, until the application ends. ``write_stage_tables``, which
backs the CLI, writes every stage's result to an output directory and can resume an interrupted run.
"""

import argparse
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.llm.decontamination import drop_contaminated
from marketgauge.llm.jaccard_join import drop_near_duplicates
from marketgauge.llm.packing import split_into_pieces, pack_pieces
from marketgauge.llm.pii import mask_pii
from marketgauge.llm.quality import drop_low_quality, fit_quality_model
from marketgauge.llm.queries import read_table, tokenizer_file
from marketgauge.operators.joins import union_all
from marketgauge.session import build_session
from marketgauge.sources.scratch import Workspace
from marketgauge.sources.tables import output_table
from marketgauge.sources.versions import FULL


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels. No-op without labels."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and recompute ``n_chars``. Null text stays null."""
    masked = docs.withColumn("text", mask_pii(docs["text"]))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids, checksum and position in a sequence of up to 2048 tokens."""
    pieces = split_into_pieces(docs, tokenizer_file())
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in a corpus directory and return the final result."""
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, transform in STAGES:
            docs = workspace.stage(transform(spark, docs, sf_dir), "corpus")
        workspace.keep("corpus")
    return docs


def write_stage_tables(
    spark: SparkSession, sf_dir: str, output_dir: str, *, run_id: str | None = None
) -> DataFrame:
    """Write each stage's result to a table named after the stage and return per-stage counts.

    Given the same ``run_id`` and corpus directory, a stage already written from the same input is
    skipped. Returns the ``step``, ``stage``, ``rows`` and distinct ``documents`` for the input and
    for every stage; rows with a null id count as one document.
    """
    docs = read_table(spark, sf_dir, "documents")
    input_path = sf_dir
    summaries = [_summarize_stage(0, "documents", docs)]
    for step, (name, transform) in enumerate(STAGES, 1):
        table = output_table(spark, output_dir, name)
        label = f"{FULL}-{sha256(repr((run_id, input_path)).encode()).hexdigest()[:12]}"
        latest = table.latest()
        if not (run_id and latest and latest.label == label):
            table.replace(transform(spark, docs, sf_dir), label)
        docs = table.read()
        input_path = table.latest().path
        summaries.append(_summarize_stage(step, name, docs))
    return union_all(summaries).orderBy("step")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv``), write the stage tables and print their counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of each stage"
    )
    parser.add_argument("--run-id", help="a name by which a stopped run can be resumed")
    args = parser.parse_args(argv)
    write_stage_tables(
        build_session(), args.source, args.output, run_id=args.run_id
    ).show(truncate=False)


def _summarize_stage(step: int, name: str, rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.lit(step).alias("step"),
        F.lit(name).alias("stage"),
        F.count("*").alias("rows"),
        F.count_distinct(F.struct("doc_id")).alias("documents"),
    )


if __name__ == "__main__":
    main()
