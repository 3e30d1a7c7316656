"""Compact binary encoding for ids, which dominate the shuffle size of joins and aggregations.

Lowercase hexadecimal ids are packed into half their bytes; other ids are stored as UTF-8. A prefix
byte identifies the encoding, so packing is collision-free and lossless. Packed ids do not preserve
the sort order of the original strings.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ``review_id`` is excluded because its sort order is the tiebreaker between reviews.
ID_COLUMNS = {
    "order_id",
    "customer_id",
    "customer_unique_id",
    "product_id",
    "seller_id",
}

HEX_PREFIX = b"h"
TEXT_PREFIX = b"t"


def pack_ids(df: DataFrame, columns: Collection[str] = ID_COLUMNS) -> DataFrame:
    """Encode the given id columns as binary, skipping any that are absent or not strings."""
    packed = {
        name: _pack_id(name) for name in _id_columns(df, "string") if name in columns
    }
    return df.withColumns(packed) if packed else df


def unpack_ids(df: DataFrame) -> DataFrame:
    """Decode any packed ``ID_COLUMNS`` back to strings."""
    return df.withColumns(
        {name: _unpack_id(name) for name in _id_columns(df, "binary")}
    )


def id_as_string(df: DataFrame, column: str) -> Column:
    """Return an id column as a string, decoding it if it is packed."""
    return _unpack_id(column) if column in _id_columns(df, "binary") else F.col(column)


def _id_columns(df: DataFrame, data_type: str) -> list[str]:
    return [
        name
        for name, col_type in df.dtypes
        if name in ID_COLUMNS and col_type == data_type
    ]


def _pack_id(column: str) -> Column:
    text = F.col(column)
    is_hexadecimal = (F.octet_length(text) % 2 == 0) & text.rlike(r"\A[0-9a-f]*\z")
    packed_hex = F.when(is_hexadecimal, F.concat(F.lit(HEX_PREFIX), F.unhex(text)))
    return packed_hex.otherwise(F.concat(F.lit(TEXT_PREFIX), text.cast("binary")))


def _unpack_id(column: str) -> Column:
    prefix = F.substring(column, 1, 1)
    payload = F.substr(column, F.lit(2))
    hex_string = F.when(prefix == F.lit(HEX_PREFIX), F.lower(F.hex(payload)))
    return hex_string.otherwise(payload.cast("string"))
