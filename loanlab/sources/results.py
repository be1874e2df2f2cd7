"""Versioned result tables with atomic overwrites, appends and upserts on plain Parquet.

Every write goes to a new ``<table>/<version>-<kind>-<token>`` directory and is committed once Spark writes its
``_SUCCESS`` marker. Readers therefore never see partial writes, a failed run leaves the previous version intact,
replayed micro-batches are idempotent, and nothing is ever deleted.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlab.concurrency import map_concurrently
from loanlab.errors import MissingResultError, StaleVersionError
from loanlab.sources import filesystem
from loanlab.workspace import new_shared_path

log = logging.getLogger(__name__)

_FULL, _CHANGE = "full", "change"
_VERSION_DIR_PATTERN = re.compile(rf"(\d+)-({_FULL}|{_CHANGE})-[0-9a-f]+")
_SUCCESS_MARKER = "_SUCCESS"
_SINK_METADATA_DIR = "_spark_metadata"


class _Version(NamedTuple):
    number: int
    kind: str
    path: str


def _iter_versions(spark: SparkSession, path: str) -> Iterator[_Version]:
    """Yield each committed version once, newest first. A full snapshot supersedes the change it was compacted from."""
    previous = None
    for name in filesystem.names_descending(spark, path):
        match = _VERSION_DIR_PATTERN.fullmatch(name)
        if (
            match
            and match[1] != previous
            and filesystem.exists(spark, f"{path}/{name}/{_SUCCESS_MARKER}")
        ):
            previous = match[1]
            yield _Version(int(match[1]), match[2], f"{path}/{name}")


def _next_version(spark: SparkSession, path: str) -> int:
    return next((version.number + 1 for version in _iter_versions(spark, path)), 0)


def _new_version_path(path: str, version: int, kind: str) -> str:
    return f"{path}/{version:010d}-{kind}-{uuid.uuid4().hex[:12]}"


class Table:
    """A result table made up of its latest full snapshot and all subsequent changes.

    ``merge`` reduces those rows to one per key, making :meth:`add` a merge-on-read upsert that writes only the
    change. Its result must not depend on how its input is batched. Without it, changes are appended.
    A single writer is assumed, so the version listing is cached after the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge = merge
        self.compact_after = compact_after
        self._written: list[_Version] | None = None

    def next_version(self) -> int:
        """Return the latest committed version number plus one, or 0 if the table has never been written."""
        return next((version.number + 1 for version in self._newest_first()), 0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        paths = [version.path for version in self._live_versions(before)]
        if self.schema is None and not paths:
            raise MissingResultError(f"no table has been written to {self.path}")
        df = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        ).parquet(*paths)
        return self.merge(df) if self.merge else df

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self._write(
            rows, self.next_version() if version is None else version, _FULL
        )

    def add(self, rows: DataFrame, version: int) -> DataFrame:
        """Append or upsert ``rows`` and return the written rows. Replaying the latest version is idempotent."""
        written_df = self._write(rows, version, _CHANGE)
        if self.merge and len(self._live_versions()) > self.compact_after:
            self.replace(self.read(before=version + 1), version)
        return written_df

    def _write(self, rows: DataFrame, version: int, kind: str) -> DataFrame:
        if version < self.next_version() - 1:
            raise StaleVersionError(
                f"{self.path} is past version {version}; start over in a new output folder"
            )
        path = _new_version_path(self.path, version, kind)
        prior_versions = self._live_versions(before=version)
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        log.info("wrote %s", path)
        self._written = [_Version(version, kind, path), *prior_versions]
        return self.spark.read.schema(rows.schema).parquet(path)

    def _newest_first(self) -> Iterable[_Version]:
        return self._written or _iter_versions(self.spark, self.path)

    def _live_versions(self, before: int | None = None) -> list[_Version]:
        live_versions = []
        for version in self._newest_first():
            if before is None or version.number < before:
                live_versions.append(version)
                if version.kind == _FULL:
                    break
        return live_versions


class Results:
    """A job's named tables and models, stored in one directory (by default a new one under the shared directory)."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = output_dir or new_shared_path(spark, "results")

    def path(self, name: str) -> str:
        """Return the path of the result ``name``."""
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Table:
        """Return the versioned table ``name``. If a schema is given, it reads as empty until the first write."""
        return Table(self.spark, self.path(name), schema, merge)

    def has(self, name: str) -> bool:
        """Return whether the table or model ``name`` has a committed version."""
        return _next_version(self.spark, self.path(name)) > 0

    def read(self, name: str) -> DataFrame:
        """Read the current rows of an overwritten or append-only table. Upserts are not merged."""
        if filesystem.exists(self.spark, f"{self.path(name)}/{_SINK_METADATA_DIR}"):
            return self.spark.read.parquet(self.path(name))
        return self.table(name).read()

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` and return the written rows."""
        return self.table(name).replace(rows)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Call :meth:`write` concurrently for several independent tables."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs, strict=True))

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save a fitted pipeline as the latest version of the model ``name``."""
        path = _new_version_path(
            self.path(name), _next_version(self.spark, self.path(name)), _FULL
        )
        model.save(path)
        filesystem.touch(self.spark, f"{path}/{_SUCCESS_MARKER}")
        log.info("saved %s", path)

    def load_model(self, name: str) -> PipelineModel:
        """Load the latest committed version of the model ``name``."""
        latest_version = next(_iter_versions(self.spark, self.path(name)), None)
        if latest_version is None:
            raise MissingResultError(f"no model has been saved to {self.path(name)}")
        return PipelineModel.load(latest_version.path)
