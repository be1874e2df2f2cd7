"""Tests for physical plan properties that determine how jobs scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.columns import CATEGORICAL_COLUMNS
from loanlab.concurrency import repartition_scan
from loanlab.operators import history, joins, ordering
from loanlab.plans import (
    cleaning,
    encoding,
    evaluation,
    explanation,
    exploration,
    intake,
)
from loanlab.plans.modelling import train_on_history
from loanlab.sources.tables import APPLICATIONS, DECISIONS, FEED, read_table


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def get_operator_paths_from_scans(df: DataFrame, column: str) -> list[str]:
    """Return the operator names from scan to plan root for each file scan that reads ``column``."""

    def get_paths(node) -> list[str]:
        if node.nodeName().startswith("Scan parquet"):
            return ["Scan"] if column in node.schema().fieldNames() else []
        children = (
            node.children().apply(index) for index in range(node.children().size())
        )
        return [
            f"{path} {node.nodeName()}"
            for child in children
            for path in get_paths(child)
        ]

    return get_paths(df._jdf.queryExecution().executedPlan().initialPlan())


def get_max_partition_row_count(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize(
    "job",
    [
        cleaning.impute_numeric_means,
        encoding.one_hot_encode,
        encoding.assemble_features,
    ],
)
def test_applying_fitted_values_needs_no_shuffle_join_or_python(
    spark, small_dir, plan_of, job
):
    assert not re.search(
        "Exchange|Join|Python|from_json", plan_of(job(spark, small_dir))
    )


def test_all_five_models_score_in_two_scans_without_a_shuffle(
    spark, data_dir, saved, plan_of
):
    trained, _ = train_on_history(spark, data_dir, saved)
    plan = plan_of(trained.score(read_table(spark, data_dir, FEED), ["event_id"]))
    assert len(get_scanned_columns(plan)) == 2
    assert not re.search("Exchange|Python", plan)


def test_evaluation_prunes_columns_and_pushes_down_filters(spark, small_dir, plan_of):
    plan = plan_of(evaluation.roc_auc(spark, small_dir))
    assert max(map(len, get_scanned_columns(plan))) == 3
    assert {"loan_id", "loan_status"} in get_scanned_columns(plan)
    assert "In(loan_status, [N,Y])" in plan
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    [evaluation.roc_curves, exploration.branch_summary, intake.csv_inferred_schema],
)
def test_tables_that_scale_with_input_are_not_auto_broadcast(
    spark, small_dir, plan_of, job
):
    result_df = job(spark, small_dir)
    result_df.collect()
    assert "Broadcast" not in plan_of(result_df)


def test_running_totals_share_one_shuffle_for_window_and_join(spark, plan_of):
    plan = plan_of(
        ordering.with_row_index(
            spark.range(100).withColumn("group", F.col("id") % 2), ["group"], ["id"]
        )
    )
    assert len(re.findall(r"Exchange\nInput .*\bid#", plan)) == 1


def test_lookup_is_broadcast_only_within_size_threshold(spark, plan_of, monkeypatch):
    df = spark.range(100)
    lookup_df = spark.range(100).withColumn("text", F.lit("x" * 100))
    assert "BroadcastHashJoin" in plan_of(joins.lookup_join(df, lookup_df, ["id"]))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert "Broadcast" not in plan_of(joins.lookup_join(df, lookup_df, ["id"]))


@pytest.mark.usefixtures("as_if_huge")
def test_skew_safe_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    joined_df = joins.skew_safe_join(
        skewed_df, spark.range(60_000).selectExpr("id", "-id AS partner"), ["id"]
    )
    assert joined_df.filter("partner = -id").count() == 60_000
    assert get_max_partition_row_count(joined_df) < 60_000 / 8


@pytest.mark.usefixtures("as_if_huge")
def test_large_group_is_sorted_across_multiple_partitions(spark):
    df = spark.range(20_000).withColumn("group", F.lit("only"))
    assert (
        get_max_partition_row_count(ordering.with_sort_position(df, "group", "id"))
        < 20_000 / 4
    )
    indexed_df = ordering.with_row_index(df, ["group"], [F.desc("id")])
    assert (
        indexed_df.filter("row_index + id = 19999 AND group_size = 20000").count()
        == 20_000
    )


def test_incremental_upsert_does_not_shuffle_history(spark, small_dir):
    history_df, feed_df, decisions_df = (
        read_table(spark, small_dir, table) for table in (APPLICATIONS, FEED, DECISIONS)
    )
    merged_df = history.upsert_into_stored(
        history_df, history.get_decided_applications(feed_df, decisions_df)
    )
    (operator_path,) = get_operator_paths_from_scans(merged_df, "gender")
    assert "Exchange" not in operator_path


def test_calibration_drops_other_scorers_before_the_shuffle(spark, small_dir):
    (operator_path,) = get_operator_paths_from_scans(
        evaluation.score_calibration(spark, small_dir), "score"
    )
    assert operator_path.index("BroadcastHashJoin") < operator_path.index("Exchange")


def test_category_metrics_exclude_strings_and_scores_from_loan_id_shuffles(
    spark, small_dir, plan_of
):
    plan = plan_of(evaluation.metrics_by_category(spark, small_dir))
    loan_id_exchanges = re.findall(r"\) Exchange\nInput .*\bloan_id#.*", plan)
    assert len(loan_id_exchanges) == 2
    assert not re.search(r"\b(score|cutoff)#", " ".join(loan_id_exchanges))
    assert all(
        exchange.count("#") < len(CATEGORICAL_COLUMNS) for exchange in loan_id_exchanges
    )


def test_branch_metrics_shuffle_once_for_ranking(spark, small_dir):
    (operator_path,) = get_operator_paths_from_scans(
        evaluation.metrics_by_branch(spark, small_dir), "score"
    )
    assert (
        operator_path[
            operator_path.index("SortMergeJoin") : operator_path.index("Window")
        ].count("Exchange")
        == 1
    )


def test_only_rejected_messages_reach_the_python_explainer(
    spark, data_dir, saved, plan_of
):
    plan = plan_of(explanation.rejection_reasons(spark, data_dir, settings=saved))
    # The formatted plan lists operators in data flow order.
    assert re.search(r"Condition : .*prediction#\d+ = 0", plan).start() < plan.index(
        ") ArrowEvalPython"
    )


def test_scan_is_repartitioned_only_with_too_few_files(spark, tmp_path, plan_of):
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in (1, 2 * num_cores):
        path = str(tmp_path / str(num_files))
        spark.range(1000, numPartitions=num_files).write.parquet(path)
        assert ("Exchange" in plan_of(repartition_scan(spark.read.parquet(path)))) == (
            num_files < num_cores / 2
        )
