"""Tests for result tables and the shared checkpoint directory."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loanlab.errors import MissingResultError, StaleVersionError
from loanlab.frames import create_literal_df
from loanlab.sources import filesystem
from loanlab.sources.results import Results, Table
from loanlab.workspace import get_shared_dir


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_write_preserves_previous_table(spark, tmp_path):
    store = Results(spark, str(tmp_path))
    store.write("numbers", spark.range(2))
    with pytest.raises(PySparkException, match="staged failure"):
        store.write(
            "numbers",
            spark.range(8).selectExpr(
                "if(id < 7, id, raise_error('staged failure')) AS id"
            ),
        )
    assert ids(store.read("numbers")) == [0, 1]
    store.write("numbers", spark.range(5, 7))
    assert ids(store.read("numbers")) == [5, 6]


def test_replacing_table_preserves_existing_files(spark, tmp_path):
    store = Results(spark, str(tmp_path))
    original_df = store.write("numbers", spark.range(2))
    (tmp_path / "numbers" / "notes.txt").write_text("kept")
    store.write("numbers", original_df.selectExpr("id + 10 AS id"))
    assert (ids(original_df), ids(store.read("numbers"))) == ([0, 1], [10, 11])
    assert (tmp_path / "numbers" / "notes.txt").read_text() == "kept"


def test_adding_same_version_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in (0, 1, 1):
        table.add(spark.range(version, version + 1), version)
    assert (ids(table.read()), ids(table.read(before=1))) == ([0, 1], [0])


def test_adding_stale_version_raises(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in (0, 1):
        table.add(spark.range(1), version)
    with pytest.raises(StaleVersionError):
        table.add(spark.range(2), 0)


def test_compaction_and_replays_preserve_upserted_table(spark, tmp_path):
    schema = "id bigint, n bigint"
    table = Table(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        2,
    )
    for version in (0, 1, 2, 2, 3):
        table.add(create_literal_df(spark, [(-1, 1), (version, 1)], schema), version)
        assert dict(table.read().collect()) == {-1: version + 1} | dict.fromkeys(
            range(version + 1), 1
        )
    assert Table(spark, str(tmp_path)).read().count() == 4 + 2


def test_writer_does_not_relist_directory_after_first_write(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    table.add(spark.range(1), 0)
    monkeypatch.setattr(
        filesystem, "names_descending", Mock(side_effect=AssertionError("listed again"))
    )
    for version in (1, 2):
        table.add(spark.range(version, version + 1), version)
    assert ids(table.read()) == [0, 1, 2]


def test_reading_missing_result_raises_unless_schema_is_given(spark, tmp_path):
    store = Results(spark, str(tmp_path))
    assert store.table("absent", "id bigint").read().count() == 0
    for read in (store.read, store.load_model):
        with pytest.raises(MissingResultError, match="absent"):
            read("absent")


def make_mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_cluster_session("/shared/checkpoints")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared/checkpoints")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_cluster_session(None))
