"""Command-line interface for listing jobs, running a job and showing its output tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields, replace
from typing import get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

import loanlab
from loanlab.errors import LoanlabError
from loanlab.jobs import JOB_MODULES, Job, get_all_jobs, get_module_jobs
from loanlab.settings import DEFAULTS, Settings
from loanlab.sources.results import Results
from loanlab.streaming.intake import read_intake_log
from loanlab.streaming.scoring import read_current_predictions

_CELL_WIDTH = 60
_UPSERTED_TABLE_READERS = {
    "current_predictions": read_current_predictions,
    "intake_log": read_intake_log,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 1 for invalid input. Invalid arguments exit with status 2."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(_format_job_list())
        return 0
    try:
        settings = _build_settings(args)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(loanlab.__name__).setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(loanlab.__name__)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    try:
        if args.command == "run":
            result_df = run_job(
                spark, get_all_jobs()[args.job], args.input, args.output, settings
            )
        else:
            result_df = _read_result(Results(spark, args.output), args.table)
        result_df.show(args.rows, truncate=_CELL_WIDTH)
    except (LoanlabError, AnalysisException) as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0


def run_job(
    spark: SparkSession,
    job: Job,
    input_path: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a job, writing to ``output_dir``. If it writes no tables itself, save its result under the job name."""
    job_params = inspect.signature(job).parameters
    options = {"output_dir": output_dir, "settings": settings}
    result_df = job(
        spark,
        input_path,
        **{name: value for name, value in options.items() if name in job_params},
    )
    return (
        result_df
        if "output_dir" in job_params
        else Results(spark, output_dir).write(job.__name__, result_df)
    )


def _read_result(store: Results, table_name: str) -> DataFrame:
    if table_name in _UPSERTED_TABLE_READERS and store.has(table_name):
        return _UPSERTED_TABLE_READERS[table_name](store)
    return store.read(table_name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=loanlab.__name__, description=loanlab.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they do")

    run_parser = subparsers.add_parser(
        "run", help="run a job, write its tables and show its result"
    )
    run_parser.add_argument(
        "job",
        choices=get_all_jobs(),
        metavar="job",
        help="a name from the list of jobs",
    )
    run_parser.add_argument(
        "input",
        help="folder of the input tables; for CSV jobs also a file, folder or glob",
    )
    run_parser.add_argument(
        "output", help="folder for the job's tables, models and stream checkpoints"
    )
    _add_setting_options(run_parser)

    show_parser = subparsers.add_parser(
        "show", help="show a table that a job has written"
    )
    show_parser.add_argument("output", help="the job's output folder")
    show_parser.add_argument("table", help="name of the table")

    for subparser in (run_parser, show_parser):
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
        )
    return parser


def _add_setting_options(parser: argparse.ArgumentParser) -> None:
    """Generate one option per ``Settings`` field so the CLI and the settings stay in sync."""
    group = parser.add_argument_group("settings")
    group.add_argument(
        "--settings",
        metavar="FILE",
        help="JSON file of settings, which the options below override",
    )
    type_hints = get_type_hints(Settings)
    for setting in fields(Settings):
        field_type = type_hints[setting.name]
        value_type = (get_args(field_type) or (field_type,))[0]
        is_list = get_origin(field_type) is tuple
        default = " ".join(map(str, setting.default)) if is_list else setting.default
        group.add_argument(
            "--" + setting.name.replace("_", "-"),
            type=value_type,
            nargs="*" if is_list else None,
            default=argparse.SUPPRESS,
            metavar=value_type.__name__.upper(),
            help=setting.metadata["meaning"]
            + ("" if default is None else f" (default: {default})"),
        )


def _build_settings(args: argparse.Namespace) -> Settings:
    options = vars(args)
    base_settings = (
        Settings.from_json(options["settings"]) if options.get("settings") else DEFAULTS
    )
    return replace(
        base_settings,
        **{
            setting.name: options[setting.name]
            for setting in fields(Settings)
            if setting.name in options
        },
    )


def _format_job_list() -> str:
    def get_summary(obj: object) -> str:
        return inspect.getdoc(obj).splitlines()[0]

    width = max(map(len, get_all_jobs()))
    sections = (
        "\n".join(
            [
                get_summary(module),
                *(
                    f"  {name:{width}}  {get_summary(job)}"
                    for name, job in get_module_jobs(module).items()
                ),
            ]
        )
        for module in JOB_MODULES
    )
    return "\n\n".join(sections)
