from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from loanlab.plans.modelling import save_trained_models, train_and_score_all_models
from loanlab.settings import Settings
from tests.awkward_tables import write_edge_case_tables
from tests.support import SCHEMAS, append_parquet_file, large_table_routes


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_parquet_file(output_dir, table, [])
    return str(output_dir)


@pytest.fixture(scope="session")
def saved(
    spark: SparkSession, data_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> Settings:
    """Train and save full-size models on ``data_dir`` once, and return settings that make jobs reuse them."""
    model_dir = str(tmp_path_factory.mktemp("models"))
    save_trained_models(spark, data_dir, output_dir=model_dir)
    return Settings(saved_models=model_dir)


@pytest.fixture(scope="session")
def predictions(
    spark: SparkSession, data_dir: str, saved: Settings
) -> dict[str, pd.DataFrame]:
    """Return each saved model's test set predictions, keyed by model name."""
    return dict(
        list(
            train_and_score_all_models(spark, data_dir, settings=saved)
            .toPandas()
            .groupby("model")
        )
    )


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with large_table_routes(spark):
        yield


def _get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)
