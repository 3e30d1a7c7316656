"""Column profiles for reconciling a load or build with its source."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.operators.joins import union_all


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with its ``row_count`` and ``null_count``."""
    return _compute_column_counts(tables).drop("char_count")


def profile_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null profile plus the exact ``distinct_count`` and, for strings, ``char_count``."""
    key_cols = ["table_name", "column_name"]
    values = union_all(_unpivot_values(name, df) for name, df in tables.items())
    distinct_counts = values.groupBy(*key_cols).agg(
        F.count_distinct("value").alias("distinct_count")
    )
    profile = _compute_column_counts(tables, with_characters=True).join(
        distinct_counts, key_cols, "left"
    )
    return profile.fillna(0, "distinct_count").select(
        *key_cols, "row_count", "null_count", "distinct_count", "char_count"
    )


def _compute_column_counts(
    tables: Mapping[str, DataFrame], with_characters: bool = False
) -> DataFrame:
    def build_counts(table_name: str, column_name: str, data_type: str) -> Column:
        char_count = F.lit(None).cast("bigint")
        if with_characters and data_type == "string":
            char_count = F.coalesce(F.sum(F.length(column_name)), F.lit(0))
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column_name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column_name)).alias("null_count"),
            char_count.alias("char_count"),
        )

    per_table = union_all(
        df.agg(
            F.array(*(build_counts(name, *field) for field in df.dtypes)).alias(
                "columns"
            )
        )
        for name, df in tables.items()
    )
    return per_table.select(F.inline("columns"))


def _unpivot_values(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot a table into one string value per row, so that all columns share one shuffle."""
    # Adding 0 normalises -0.0 to 0.0; the two are equal but cast to different strings.
    string_cols = [
        (F.col(name) + 0 if data_type == "double" else F.col(name))
        .cast("string")
        .alias(name)
        for name, data_type in df.dtypes
    ]
    unpivoted = df.select(*string_cols).unpivot([], df.columns, "column_name", "value")
    return unpivoted.withColumn("table_name", F.lit(table_name))
