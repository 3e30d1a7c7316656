"""Embed small datasets, such as fitted model coefficients, as literals in a query plan."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from literals. Unlike ``createDataFrame``, this starts no Python worker."""
    structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.tvf.inline(structs.cast(f"array<struct<{schema}>>"))


def numeric_array_literal(numbers: Iterable[float]) -> Column:
    """Build an array of doubles in one JVM call, where ``lit`` would make several per element."""
    return F.expr(f"array({', '.join(f'{number!r}D' for number in numbers)})")
