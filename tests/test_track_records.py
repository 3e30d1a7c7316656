"""Tests for target-encoded features: their values and shuffle behavior."""

import math

import pytest
from pyspark.sql import functions as F

from marketgauge.functions.ids import pack_ids
from marketgauge.models.classification import (
    FOLDS,
    PRIOR_CASES,
    base_rate,
    with_target_encoding,
)
from marketgauge.operators.joins import MAX_BROADCAST_ROWS_SETTING


@pytest.mark.parametrize(("broadcast_rows", "shuffled"), [("4", False), ("3", True)])
def test_target_encoding_is_out_of_fold_and_broadcasts_one_row_per_key(
    frame, configure, capsys, broadcast_rows, shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({MAX_BROADCAST_ROWS_SETTING: broadcast_rows})
    samples = [
        (str(n), ["r", "s", "t", None][n % 4], [0, 1, None][n % 3]) for n in range(90)
    ]
    df = frame(samples, "order_id string, seller_id string, label int")
    df = df.withColumn("own_fold", F.pmod(F.xxhash64("order_id"), F.lit(FOLDS)))
    encoded_df = with_target_encoding(
        pack_ids(df), "order_id", {"record": F.col("seller_id")}
    )
    encoded_df.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == shuffled

    rows = encoded_df.collect()
    prior_rate = base_rate(60, 30)
    assert len(rows) == len(samples)
    for row in rows:
        peers = [
            peer
            for peer in rows
            if peer.seller_id == row.seller_id and peer.label in (0, 1)
        ]
        labels = [
            peer.label
            for peer in peers
            if row.label is None or peer.own_fold != row.own_fold
        ]
        smoothed_rate = (sum(labels) + PRIOR_CASES * prior_rate) / (
            len(labels) + PRIOR_CASES
        )
        assert row.record == pytest.approx(math.log(smoothed_rate / prior_rate))
