"""Streams end up with the same tables however their input is batched, and whenever they crash."""

from __future__ import annotations

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loanlab.plans.intake import csv_load_applications
from loanlab.plans.modelling import train_on_history
from loanlab.settings import Settings
from loanlab.sources.results import Results, Table
from loanlab.sources.tables import (
    APPLICATIONS,
    CSV_LINES,
    DECISIONS,
    FEED,
    read_table,
    stream_table,
)
from loanlab.streaming import intake, monitoring, scoring
from loanlab.streaming.messages import stream_scored_feed
from loanlab.streaming.standings import stream_confusion_deltas
from tests.awkward_tables import HEADER, make_export_lines
from tests.support import (
    FAST_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    append_parquet_file,
    get_job_sql,
    read_table_rows,
)

STREAMING_JOBS = [
    scoring.stream_scorecard,
    scoring.stream_current_predictions,
    monitoring.stream_daily_approvals,
    monitoring.stream_imputation_statistics,
    monitoring.stream_live_confusion,
    intake.stream_csv_intake,
]


def copy_backdated_files(
    source: str, target: Path, table: str, parts: slice, days_old: int = 0
) -> None:
    """Copy some of a table's files, as if they had been written that long ago."""
    folder = target / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    written = time.time() - days_old * 86_400
    for file in sorted((Path(source) / folder.name).iterdir())[parts]:
        os.utime(shutil.copy(file, folder), (written, written))


def crash_after_first_write(run) -> None:
    """Let a batch write one table and then fail, before Spark has recorded it as done."""
    write = Table._write

    def write_and_fail(*arguments):
        write(*arguments)
        raise OSError("staged crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged crash"
    ):
        patch.setattr(Table, "_write", write_and_fail)
        run()


@pytest.mark.parametrize("stream", STREAMING_JOBS, ids=lambda stream: stream.__name__)
def test_a_stream_loses_or_doubles_no_row_through_a_crash_or_old_files(
    spark, awkward_dir, tmp_path, stream
):
    inbox = tmp_path / "input"

    def run():
        return stream(spark, str(inbox), output_dir=str(tmp_path / "output"))

    for delivery in (2, 1, 0):
        for table in (FEED, DECISIONS, CSV_LINES):
            copy_backdated_files(
                awkward_dir,
                inbox,
                table,
                slice(delivery, None, 3),
                days_old=30 * (2 - delivery),
            )
        if delivery == 1:
            crash_after_first_write(run)
        else:
            assert_matches_sql(run(), get_job_sql(stream), inbox)
    assert_matches_sql(run(), get_job_sql(stream), awkward_dir)


@pytest.mark.parametrize(("early", "late"), [(FEED, DECISIONS), (DECISIONS, FEED)])
def test_live_confusion_does_not_care_which_stream_is_ahead(
    spark, awkward_dir, tmp_path, early, late
):
    stream = monitoring.stream_live_confusion
    inbox = append_parquet_file(tmp_path / "input", late, [])
    for table in (early, late):
        append_parquet_file(inbox, table, read_table_rows(awkward_dir, table))
        assert_matches_sql(
            stream(spark, inbox, output_dir=str(tmp_path / "output")),
            get_job_sql(stream),
            inbox,
        )


def test_streamed_predictions_equal_batch_scores_and_keep_their_model(
    spark, awkward_dir, tmp_path
):
    inbox = tmp_path / "input"
    settings = replace(FAST_SETTINGS, files_per_batch=1)

    def run():
        return scoring.stream_predictions(
            spark, str(inbox), output_dir=str(tmp_path / "output"), settings=settings
        )

    copy_backdated_files(awkward_dir, inbox, APPLICATIONS, slice(None))
    copy_backdated_files(awkward_dir, inbox, FEED, slice(1))
    run()
    append_parquet_file(
        inbox,
        APPLICATIONS,
        [{"loan_id": loan, "loan_status": "Y"} for loan in range(1000, 2000)],
    )
    copy_backdated_files(awkward_dir, inbox, FEED, slice(1, None), days_old=30)
    run()
    # A crash after the last batch was written, but before Spark recorded it as done.
    commits = tmp_path / "output" / "checkpoints" / "stream_predictions" / "commits"
    last = max(commits.glob("[0-9]*"), key=lambda commit: int(commit.name))
    for record in (last, commits / f".{last.name}.crc"):
        record.unlink(missing_ok=True)

    trained, _ = train_on_history(spark, awkward_dir, settings, "boosted_trees")
    expected = trained.score(
        read_table(spark, awkward_dir, FEED), ["event_id", "loan_id"]
    ).drop("model")
    assert_same_rows(run().collect(), expected.collect())
    assert (
        Results(spark, str(tmp_path / "output")).read("stream_predictions").count()
        == expected.count()
    )


def test_an_export_that_is_delivered_again_is_loaded_once(spark, tmp_path):
    inbox = str(tmp_path / "input")
    output = str(tmp_path / "output")
    for file_id in (1, 2):
        append_parquet_file(inbox, CSV_LINES, make_export_lines(file_id))
    expected = csv_load_applications(spark, inbox).collect()
    append_parquet_file(inbox, CSV_LINES, make_export_lines(1))

    log = intake.stream_csv_intake(
        spark, inbox, output_dir=output, settings=Settings(files_per_batch=1)
    )

    assert sorted(entry.file_id for entry in log.collect()) == [1, 2]
    assert_same_rows(
        Results(spark, output).read("intake_applications").collect(), expected
    )


@pytest.mark.parametrize("first", [0, 1], ids=["header first", "header last"])
def test_an_export_in_several_parts_is_loaded_in_full(spark, tmp_path, first):
    inbox = str(tmp_path / "input")
    results = Results(spark, str(tmp_path / "output"))
    for part in (first, 1 - first):
        append_parquet_file(inbox, CSV_LINES, make_export_lines(1)[part::2])

    log = intake.stream_csv_intake(
        spark, inbox, output_dir=results.folder, settings=Settings(files_per_batch=1)
    )

    assert_matches_sql(log, get_job_sql(intake.stream_csv_intake), inbox)
    assert intake.read_intake_log(results).collect() == log.collect()
    assert_same_rows(
        results.read("intake_applications").collect(),
        csv_load_applications(spark, inbox).collect(),
    )


def test_a_later_batch_of_the_live_confusion_touches_only_its_own_loans(
    spark, tmp_path
):
    inbox = append_parquet_file(
        tmp_path / "input",
        FEED,
        [{"event_id": loan, "loan_id": loan} for loan in range(20_000)],
    )
    append_parquet_file(inbox, DECISIONS, [])
    moves = stream_confusion_deltas(
        stream_scored_feed(spark, inbox, Settings()),
        stream_table(spark, inbox, DECISIONS),
    )

    def state_after_run():
        writer = (
            moves.writeStream.format("noop")
            .outputMode("update")
            .trigger(availableNow=True)
        )
        query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    state_after_run()
    append_parquet_file(
        inbox, DECISIONS, [{"decision_id": 1, "loan_id": 1, "loan_status": "Y"}]
    )
    state = state_after_run()
    assert state.numRowsUpdated == 1 and state.numRowsTotal > 50


def test_the_state_of_the_live_confusion_gets_its_news_in_a_single_column(
    spark, awkward_dir
):
    moves = stream_confusion_deltas(
        stream_scored_feed(spark, awkward_dir, Settings()),
        stream_table(spark, awkward_dir, DECISIONS),
    )
    stateful = moves._jdf.queryExecution().analyzed()
    assert stateful.nodeName() == "FlatMapGroupsInPandasWithState"
    assert list(stateful.child().schema().fieldNames()) == ["key", "news"]


def test_live_confusion_keeps_apart_neighbouring_extreme_and_missing_ids(
    spark, tmp_path
):
    loans = [*range(-300, 300), 2**63 - 2, 2**63 - 1, -(2**63), None]
    inbox = str(tmp_path / "input")
    output = str(tmp_path / "output")

    def matrix():
        cells = monitoring.stream_live_confusion(
            spark, inbox, output_dir=output
        ).collect()
        return {(label, prediction): n for label, prediction, n in cells}

    append_parquet_file(inbox, FEED, [{"loan_id": loan} for loan in loans] * 2)
    append_parquet_file(
        inbox, DECISIONS, [{"loan_id": loan, "loan_status": "N"} for loan in loans] * 2
    )
    assert matrix() == {(0, 0): 603, (0, 1): 0, (1, 0): 0, (1, 1): 0}

    append_parquet_file(
        inbox,
        FEED,
        [
            {"event_id": loan, "loan_id": loan, "credit_history": 1.0}
            for loan in loans[::2]
        ],
    )
    reversals = {0: "Y", 1: "Y", 2: None, 2**63 - 1: "Y", None: "Y"}
    append_parquet_file(
        inbox,
        DECISIONS,
        [
            {"decision_id": i, "loan_id": i, "loan_status": to}
            for i, to in reversals.items()
        ],
    )
    assert matrix() == {(0, 0): 299, (0, 1): 300, (1, 0): 2, (1, 1): 1}


def test_csv_files_are_picked_up_as_they_are_dropped_into_a_folder(spark, tmp_path):
    inbox = tmp_path / "input"
    output = str(tmp_path / "output")
    inbox.mkdir()
    (inbox / "a.csv").write_text(
        f"{HEADER}\nA1,Male,1,2,Y\nA2,Male,1,2,N\nA3,Male,1,2,\n"
    )
    intake.stream_csv_intake(spark, str(inbox), output_dir=output)
    (inbox / "b.csv").write_text("Loan_ID\nB1\n")
    os.utime(inbox / "b.csv", (1e9, 1e9))

    log = intake.stream_csv_intake(spark, str(inbox), output_dir=output).collect()

    by_file = {Path(entry.file_id).name: entry[1:] for entry in log}
    assert by_file == {"a.csv": (True, 3, 1, 1), "b.csv": (False, 0, 0, 0)}
    assert Results(spark, output).read("intake_applications").count() == 3


def test_with_an_interval_a_stream_keeps_its_table_current_until_stopped(
    spark, awkward_dir, tmp_path
):
    stream = scoring.stream_current_predictions
    results = Results(spark, str(tmp_path / "output"))
    inbox = append_parquet_file(tmp_path / "input", FEED, [])
    staging = tmp_path / "staging"
    copy_backdated_files(awkward_dir, staging, FEED, slice(2))

    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            stream,
            spark,
            inbox,
            output_dir=results.folder,
            settings=Settings(trigger_interval="1 second"),
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for file in sorted(staging.glob("*/*")):
                file.rename(Path(inbox) / file.parent.name / f"new-{file.name}")
                # A look at the folder that began before the file arrived may end the first wait.
                query.processAllAvailable()
                query.processAllAvailable()
                assert_matches_sql(
                    scoring.read_current_predictions(results),
                    get_job_sql(stream),
                    inbox,
                )
        finally:
            query.stop()
    assert_matches_sql(running.result(), get_job_sql(stream), inbox)


def test_a_stream_leaves_the_session_as_it_found_it(spark, awkward_dir):
    before = spark.conf.getAll
    scoring.stream_scorecard(spark, awkward_dir)
    assert spark.conf.getAll == before
    assert not spark.streams.active
