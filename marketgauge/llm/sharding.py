"""Shard documents by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential arrival time from a hash of the key and its own
name, divided by its weight. The child with the earliest time is selected (Weil et al., "CRUSH", SC
2006, with exponential straws). Draws are independent, so changing weights only moves rows into or
out of the reweighted subtrees, never between two unchanged siblings. Everything runs as Spark
expressions.

A vacant shard keeps its weight in the tree. If it is selected, the region retries among its active
shards and adds the retry's time to its own arrival time. The exponential distribution is
memoryless, so all proportions stay exact, and activating or vacating a shard moves only that
shard's rows.
"""

import json
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.llm.rows import number_rows_by_group, uniform

CHILDREN_SCHEMA = "array<struct<name: string, weight: double, place: int>>"


class Shard(NamedTuple):
    """A leaf of the shard tree. Receives rows in proportion to its weight unless vacant."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    vacant: bool = False


def build_uniform_shard_tree(
    count: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards numbered from 0, filling racks and regions in order.

    The last region is padded with vacant shards, so adding a shard only moves rows into that shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            f"region-{i // shards_per_region}",
            f"rack-{i // shards_per_rack}",
            i,
            vacant=i >= count,
        )
        for i in range(count + -count % shards_per_region)
    ]


def shard_for_key(key: Column, shards: Sequence[Shard]) -> Column:
    """Return the shard number for the key. Null keys are hashed like any other value."""
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("Shard numbers must be unique")
    shards = [shard for shard in shards if shard.weight]
    if all(shard.vacant for shard in shards) or any(
        shard.weight < 0 for shard in shards
    ):
        raise ValueError("Weights must not be negative, and one shard must take rows")
    (regions,), *lower_levels = _build_tree_levels(shards)

    def descend_to_shard(node_index: Column) -> Column:
        for level in lower_levels:
            node_index = _weighted_rendezvous_hash(
                key, _typed_literal(level, f"array<{CHILDREN_SCHEMA}>")[node_index]
            )["place"]
        return _typed_literal([shard.number for shard in shards], "array<int>")[
            node_index
        ]

    def select_candidate(region_nodes: list[dict]) -> Column:
        selected = _weighted_rendezvous_hash(
            key, _typed_literal(region_nodes, CHILDREN_SCHEMA)
        )
        return selected.withField("place", descend_to_shard(selected["place"]))

    full_regions, candidates = [], []
    for region, name in zip(
        regions, dict.fromkeys(shard.region for shard in shards), strict=True
    ):
        region_shards = [shard for shard in shards if shard.region == name]
        vacant_ids = [shard.number for shard in region_shards if shard.vacant]
        active_nodes = [
            _child_node(("again", *s[:3]), s.weight, s.number)
            for s in region_shards
            if not s.vacant
        ]
        if not vacant_ids:
            full_regions.append(region)
        elif active_nodes:
            first = select_candidate([region])
            retry = _weighted_rendezvous_hash(
                key, _typed_literal(active_nodes, CHILDREN_SCHEMA)
            )
            fallback = retry.withField("time", first["time"] + retry["time"])
            candidates.append(
                F.when(first["place"].isin(vacant_ids), fallback).otherwise(first)
            )
    return F.array_min(F.array(*candidates, select_candidate(full_regions)))["place"]


def assign_shards(
    df: DataFrame, shards: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add a ``shard`` column and a ``slot``, the consecutive 0-based row number within the shard.

    The shard depends only on the key and the tree. Slots are ordered by a hash of the key, so
    reading a shard in slot order gives a deterministic shuffle. Rows with the same key, including
    null, share a shard but get distinct slots. Existing ``shard`` and ``slot`` columns are
    overwritten, and all other columns are preserved.
    """
    ranked_df, _ = number_rows_by_group(
        df.withColumn("shard", shard_for_key(df[key], shards)), "shard", [key]
    )
    row_with_slot = F.col("row").withField("slot", F.col("number"))
    return ranked_df.select(row_with_slot.alias("row")).select("row.*")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 250_000
) -> None:
    """Write rows, sorted by slot, to new ``shard=<n>/shard_file=<n>`` Parquet partitions."""
    with_file_df = sharded_df.withColumn(
        "shard_file", F.floor(F.col("slot") / rows_per_file)
    )
    partition_cols = "shard", "shard_file"
    sorted_df = with_file_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    )
    sorted_df.write.partitionBy(*partition_cols).parquet(path)


def _build_tree_levels(shards: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return the nodes at the region, rack and shard levels, each grouped by parent."""
    parents, levels = [()], []
    for depth in (1, 2, 3):
        weights: Counter[tuple] = Counter()
        for shard in shards:
            weights[shard[:depth]] += shard.weight
        children: dict[tuple, list[dict]] = {parent: [] for parent in parents}
        for index, (path, weight) in enumerate(weights.items()):
            children[path[:-1]].append(_child_node(path, weight, index))
        parents = list(weights)
        levels.append(list(children.values()))
    return levels


def _child_node(path: tuple, weight: float, index: int) -> dict:
    return {"name": json.dumps(path), "weight": weight, "place": index}


def _weighted_rendezvous_hash(key: Column, children: Column) -> Column:
    """Return the ``time`` and ``place`` of the earliest-arriving child, or null if none exist."""

    def draw_arrival(child: Column) -> Column:
        arrival_time = -F.log(uniform(key, child["name"])) / child["weight"]
        return F.struct(arrival_time.alias("time"), child["place"].alias("place"))

    return F.array_min(F.transform(children, draw_arrival))


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
