"""Run a corpus job on a directory of tables: ``python -m loanlab.llm <job> <tables> <output>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loanlab.jobs import get_module_jobs
from loanlab.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="loanlab.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in get_module_jobs(queries).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("tables", help="folder of the input tables")
        subparser.add_argument(
            "output", help="folder for the result, which must not exist yet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(parser.prog).getOrCreate()
    args.job(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
