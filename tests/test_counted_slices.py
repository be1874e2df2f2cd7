"""Tests that batched row counting and sorting match their row-level equivalents."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlab.operators import copies, ordering
from loanlab.workspace import materialize


@pytest.fixture
def rows(spark) -> DataFrame:
    # Skewed input: one row makes up half the table, another appears 300 times, and the rest appear twice.
    keys_df = spark.range(30_000).selectExpr(
        "if(id < 15000, 0, if(id < 15300, 1, id div 2)) AS key"
    )
    return keys_df.selectExpr(
        "smallint(key % 2) AS label", "key / 7 AS amount", "smallint(key % 257) AS area"
    )


def map_counted_identity(df: DataFrame, n_partitions: int) -> DataFrame:
    schema = "label smallint, amount double, area smallint, weight bigint"
    return copies.map_weighted_partitions(
        df, n_partitions, lambda table: iter(table.to_batches()), schema
    )


@pytest.mark.parametrize("partitions", [1, 3, 4])
def test_weighted_partitions_preserve_rows_and_weights_with_one_shuffle(
    rows, partitions, capsys
):
    expected = copies.partition_weighted_rows(rows, partitions).drop("place").collect()
    assert sorted(map_counted_identity(rows, partitions).collect()) == sorted(expected)
    map_counted_identity(rows, partitions).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_weighted_partitions_are_balanced_and_deterministic(rows, monkeypatch):
    expected = map_counted_identity(rows, 4).rdd.glom().collect()
    monkeypatch.setattr(copies, "_ROWS_AT_A_TIME", 1)
    assert map_counted_identity(rows.repartition(2), 4).rdd.glom().collect() == expected
    assert max(map(len, expected)) < 1.2 * min(map(len, expected))


def test_running_totals_match_window_sum_for_interleaved_groups(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 3)
    df = spark.range(500).selectExpr(
        "nullif(id % 4, 0) AS model", "id div 4 AS score", "id AS n"
    )
    ordered_df = materialize(
        ordering.with_group_sort_position(df, ["model"], F.desc("score"))
    )
    actual_df = ordering.with_running_totals(ordered_df, ["model"], ["n"]).select(
        "n", "n_upto"
    )
    expected_df = df.select(
        "n", F.sum("n").over(Window.partitionBy("model").orderBy(F.desc("score")))
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
