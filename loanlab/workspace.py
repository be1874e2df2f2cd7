"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loanlab.sources import filesystem

_ARCHIVE_NAME = "loanlab-for-workers.zip"
_ship_library_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one, since a folder on one
    machine is of no use to the others.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="loanlab-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory. Later reads see the same rows in the same partitions."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back.

    Unlike a checkpoint, Parquet provides columnar compression, column pruning and accurate size statistics, which
    matters for wide results and inside loops. Partitioning is not preserved.
    """
    path = new_shared_path(rows.sparkSession, "table")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parent
    with _ship_library_lock:
        if not package_dir.is_dir() or any(
            file.endswith(_ARCHIVE_NAME) for file in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        archive_path = f"{new_shared_path(spark, 'code')}/{_ARCHIVE_NAME}"
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        filesystem.write_bytes(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)
