"""Queries that run each operator with production settings on the full tables of a corpus.

The results are audit tables: one row per document, page or piece, with digests in place of large
outputs. The corpus directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings``, each as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.llm.decontamination import find_contamination
from marketgauge.llm.html_extraction import main_text
from marketgauge.llm.jaccard_join import similarity_groups
from marketgauge.llm.labels import fold_id
from marketgauge.llm.packing import split_into_pieces, pack_pieces
from marketgauge.llm.pii import detect_pii_spans
from marketgauge.llm.pii_patterns import PII_PATTERNS
from marketgauge.llm.quality import MIN_SCORE, fit_quality_model, quality_score
from marketgauge.llm.sharding import (
    assign_shards,
    build_uniform_shard_tree,
    shard_for_key,
)
from marketgauge.llm.toxicity import fit_toxicity_model, toxicity_score
from marketgauge.llm.url_filter import Rule, classify_urls, split_url
from marketgauge.llm.vector_search import build_index, quantize_embedding, search_top_k
from marketgauge.operators.joins import join_lookup

# The operators process a few megabytes at a time, so larger batches only waste executor memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"
TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 16
VECTOR_SCALE = 64
QUERY_SPACING = 20
NEIGHBOURS = 20
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table, capping the session's Arrow batch size unless it is already set."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each piece's position in the packed sequences and a checksum of its token ids."""
    pieces = split_into_pieces(
        read_table(spark, corpus_dir, "documents"), tokenizer_file()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the regex-matched spans."""
    docs = read_table(spark, corpus_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return docs.select("doc_id", detect_pii_spans(docs["text"]).alias("spans")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_PATTERNS
        ),
        F.sha2(serialize_spans(filter_spans(*PII_PATTERNS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's contamination: overlapping word count and matched benchmark items."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of four folds from training."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    held_out = fold_id(4).eqNullSafe(2)
    model = fit_quality_model(docs, labels.filter(~held_out))
    return _predict_held_out(
        docs, held_out, quality_score(docs["text"], model), MIN_SCORE
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds from training."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    held_out = fold_id(5).eqNullSafe(0)
    model = fit_toxicity_model(docs, labels.filter(~held_out))
    return _predict_held_out(docs, held_out, toxicity_score(docs["text"], model), 0.5)


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, corpus_dir, "pages")
    extracted = pages.select("page_id", "url", main_text(pages["html"]).alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantized inner product."""
    vector = quantize_embedding(F.col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, corpus_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(F.col("vec_id") % QUERY_SPACING == 0).toDF(
        "query_id", "vector"
    )
    return search_top_k(build_index(vectors), queries, NEIGHBOURS)


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to host reputation.

    A page whose path ends in the id of a labelled document inherits that document's label: bad if
    it is low quality or toxic.
    """
    pages, labels = (
        read_table(spark, corpus_dir, name) for name in ("pages", "labels")
    )
    doc_id = F.regexp_extract(split_url(F.col("url"))[1], r"/([0-9]+)(?:/|\.\w+)?$", 1)
    url_doc_ids = pages.select("url", doc_id.try_cast("long").alias("doc_id"))
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    doc_labels = labels.groupBy("doc_id").agg(F.max(is_bad).alias("bad")).dropna()
    return classify_urls(
        pages,
        join_lookup(url_doc_ids.dropna(), doc_labels, "doc_id", "inner"),
        URL_RULES,
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_sizes = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(
        F.col("doc_id"), build_uniform_shard_tree(SHARDS + 1)
    )
    return assign_shards(doc_sizes, build_uniform_shard_tree(SHARDS)).withColumn(
        "grown_shard", shard_after_resize
    )


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard 0.9, 3-word shingles)."""
    docs = read_table(spark, corpus_dir, "documents")
    groups = similarity_groups(docs, shingle_words=3, threshold=0.9, count_links=True)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
