"""Keyword extraction from the comments in bad reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.measures import denoised, is_bad_review
from marketgauge.operators.joins import join_lookup
from marketgauge.operators.top_lists import top_per_group
from marketgauge.plans.core import Core
from marketgauge.sources.raw import read_raw
from marketgauge.sources.scratch import stage


def seller_complaint_terms(
    spark: SparkSession, source_dir: str, *, terms: int = 5, min_complaints: int = 2
) -> DataFrame:
    """Return the top terms in each seller's bad reviews, ranked by TF-IDF.

    A complaint is an order with text in a bad review, and each term counts once per complaint.
    A term's weight is the number of the seller's complaints containing it, times the log of its
    inverse document frequency across all complaints.
    """
    comment = F.lower(
        F.concat_ws(" ", "review_comment_title", "review_comment_message")
    )
    term = F.explode(
        F.array_distinct(F.regexp_extract_all(comment, F.lit(r"\p{L}+"), 0))
    )
    bad_reviews = read_raw(spark, source_dir, "raw_reviews").filter(is_bad_review())
    order_terms = stage(
        bad_reviews.select("order_id", term.alias("term")).distinct(), "complaint-terms"
    )
    items = Core(spark, source_dir).items.select("order_id", "seller_id")
    seller_complaints = join_lookup(
        items, order_terms.select("order_id").distinct(), "order_id", "left_semi"
    )
    seller_complaints = stage(seller_complaints.distinct(), "complaint-sellers")

    complaints = seller_complaints.select("order_id").distinct()
    by_term = join_lookup(order_terms, complaints, "order_id", "left_semi").groupBy(
        "term"
    )
    doc_frequencies = by_term.agg(F.count("*").alias("market_complaints"))
    term_frequencies = (
        join_lookup(order_terms, seller_complaints, "order_id", "inner")
        .groupBy("seller_id", "term")
        .agg(F.count("*").alias("complaints"))
        .filter(F.col("complaints") >= min_complaints)
    )
    weighted_terms = join_lookup(term_frequencies, doc_frequencies, "term").withColumn(
        "weight",
        F.col("complaints") * F.log(complaints.count() / F.col("market_complaints")),
    )
    top_terms = top_per_group(
        weighted_terms, ["seller_id"], [denoised("weight").desc(), "term"], terms
    )
    return top_terms.select(
        "seller_id", "place", "term", "complaints", "market_complaints", "weight"
    )
