"""Tests for the partitioning used to compute running totals."""

import pyarrow.parquet as pq

from boomerang.operators import ordered
from boomerang.session import materialize
from tests.support import collect_records


def test_materialized_partitions_are_sorted_before_windowing(
    spark, as_if_large, monkeypatch
):
    counts = spark.range(2000).selectExpr(
        "string(id % 2) AS model", "hash(id) / 7 AS score", "1L AS n"
    )
    materialized = []
    monkeypatch.setattr(
        ordered,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    totals = ordered.running_totals(
        counts, ["model"], ["score"], ["n"], descending=True
    )
    assert [
        row["running_n"] for row in collect_records(totals, "model", "score")
    ] == 2 * list(range(1000, 0, -1))
    partition_scores = [
        pq.read_table(path)["score"].to_pylist()
        for path in materialized[0].inputFiles()
    ]
    assert len(partition_scores) > 1 and all(
        scores == sorted(scores, reverse=True) for scores in partition_scores
    )
