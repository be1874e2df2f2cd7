"""Train linear models on the count-weighted rows of a large table and return them as MLlib models.

Training aggregates the loss over all rows about a hundred times, with one Spark job each time. Feature vectors would
not fit in executor memory, so the rows are run-length encoded. Rows with the same categorical and low-cardinality
numeric values form a run, which stores and multiplies those values once. Each row stores only its weight and its
remaining numeric features.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml import classification as ml
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame, Row, SparkSession

from loanlab.concurrency import BatchedAction
from loanlab.operators import descent
from loanlab.operators.copies import map_weighted_partitions
from loanlab.operators.ensembles import build_spark_model
from loanlab.operators.features import PREPARED, Encoding
from loanlab.operators.runs import (
    LossFunction,
    RunLengthBlock,
    divide_at_hinge,
    hinge_loss,
    hinge_sums_near,
    log_loss,
    compute_loss_and_gradient,
)

# A numeric feature with at most this many distinct values in a block is stored once per run.
_FEW_VALUES = 32
# The minimum row count that justifies a separate task, and the maximum row count per task.
_LEAST_TASK_ROWS = 1_000_000
_MOST_TASK_ROWS = 5_000_000
# How far the centred weights may move before the active set (rows near the hinge) is rebuilt, and the step size below
# which building it is worthwhile. Neither affects the loss.
_REACH, _SHORT_STEP = 0.03, 0.01
# Seconds to wait before a full pass, so that a concurrent fit can submit its next weights to the same batch.
_PATIENCE = 0.01
_CACHE = StorageLevel.MEMORY_AND_DISK_DESER

# Maps the model parameters (slot weights and intercept) to the total loss and its gradient.
LossAggregator = Callable[[np.ndarray], np.ndarray]


class CachedBlocks(NamedTuple):
    """Packed rows cached on the executors, with the total weight of ``approved`` rows and the sum of squared weights.

    Transferring rows to Python costs more than computing a loss, so concurrent calls to ``sums`` share a single pass.
    """

    spark: SparkSession
    blocks: RDD[RunLengthBlock]
    sums: BatchedAction[tuple[LossFunction, np.ndarray], np.ndarray]
    approved: float
    squares: float

    def sums_of(self, loss_fn: LossFunction) -> LossAggregator:
        """Return an aggregator that evaluates ``loss_fn`` and its gradient over all rows."""
        return lambda params: self.sums((loss_fn, params))


class _HingeLossAggregator:
    """Compute the exact hinge loss and gradient over all rows, scanning only an active set once the steps are small.

    While the weights stay within ``_REACH`` of an anchor point, most rows cannot cross the hinge. Their loss is linear
    in the weights in that region, so it is aggregated once, at the anchor. Weights outside it require a full pass.
    """

    def __init__(
        self,
        blocks: RDD[RunLengthBlock],
        encoding: Encoding,
        full_pass: LossAggregator | None = None,
    ):
        self.full_pass = full_pass or (
            lambda params: _aggregate_losses_and_gradients(
                blocks, [(hinge_loss, params)]
            )[0]
        )
        self.blocks = blocks
        self.means = _get_scaled_means(encoding)
        self.n_numbers = len(encoding.numbers)
        self.previous = self.anchor = None
        self.held: list[RDD] = []

    def __call__(self, params: np.ndarray) -> np.ndarray:
        step_size, self.previous = self._distance(params, self.previous), params
        if not self._distance(params, self.anchor) < _REACH:
            if not step_size < _SHORT_STEP:
                return self.full_pass(params)
            self._anchor_at(params)
        return _total(self.held[-1], partial(hinge_sums_near, self.anchor, params))

    def close(self) -> None:
        while self.held:
            self.held.pop().unpersist()

    def _anchor_at(self, params: np.ndarray) -> None:
        self.close()
        split_blocks = self.blocks.map(
            partial(divide_at_hinge, params, _REACH, self.means, self.n_numbers)
        )
        self.anchor, self.held = params, [split_blocks.persist(_CACHE)]
        n_tasks = _choose_task_count(
            split_blocks.map(lambda parts: len(parts[1].weights)).sum(),
            split_blocks.context.defaultParallelism,
        )
        if n_tasks <= split_blocks.getNumPartitions() // 2:
            self.held.append(split_blocks.coalesce(n_tasks).persist(_CACHE))

    def _distance(self, params: np.ndarray, other: np.ndarray | None) -> float:
        if other is None:
            return math.inf
        delta = params - other
        return math.hypot(*delta[:-1], delta[-1] + delta[:-1] @ self.means)


def pack_rows(prepared: DataFrame, encoding: Encoding, n_partitions: int) -> DataFrame:
    """Run-length encode prepared rows with a ``label`` into pickled blocks in a ``runs`` column.

    Requires a scaled encoding without wide categories. A key column is included when counting duplicate rows, as in
    :func:`map_weighted_partitions`.
    """

    def pack_partition(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for label in table["label"].unique().to_pylist():
            for block in _run_length_encode(
                table.filter(pc.equal(table["label"], label)),
                1 if label else -1,
                encoding,
            ).cut():
                yield pa.RecordBatch.from_pylist([{"runs": pickle.dumps(block)}])

    cardinalities = {"label": 2} | {
        PREPARED + category: len(encoding.slots_of(category)) + 1
        for category in encoding.modes
    }
    downcast = prepared.withColumns(
        {name: prepared[name].cast("smallint") for name in cardinalities}
    )
    return map_weighted_partitions(
        downcast, n_partitions, pack_partition, "runs binary", cardinalities
    )


@contextmanager
def cached(packed: DataFrame, encoding: Encoding) -> Iterator[CachedBlocks]:
    """Deserialize and cache the output of :func:`pack_rows` for training, and unpersist it on exit."""
    n_tasks = _choose_task_count(
        encoding.n_rows, packed.sparkSession.sparkContext.defaultParallelism
    )
    blocks = (
        packed.coalesce(n_tasks)
        .rdd.map(lambda row: pickle.loads(row.runs))
        .persist(_CACHE)
    )

    def compute_weight_sums(block: RunLengthBlock) -> np.ndarray:
        return np.array(
            [
                float(block.weights.sum()) * (block.sign > 0),
                np.square(block.weights, dtype=float).sum(),
            ]
        )

    try:
        batched_sums = BatchedAction(
            partial(_aggregate_losses_and_gradients, blocks), _PATIENCE
        )
        yield CachedBlocks(
            packed.sparkSession,
            blocks,
            batched_sums,
            *_total(blocks, compute_weight_sums),
        )
    finally:
        blocks.unpersist()


def fit_logistic(rows: CachedBlocks, encoding: Encoding, estimator: Estimator) -> Model:
    """Fit a logistic regression using the hyperparameters of ``estimator``."""
    if 0 < rows.approved < encoding.n_rows:
        log_odds = math.log(rows.approved / (encoding.n_rows - rows.approved))
        weights, intercept = _fit(
            rows,
            encoding,
            estimator,
            rows.sums_of(log_loss),
            descent.smooth_step,
            log_odds,
        )
    else:
        weights = np.zeros(encoding.width)
        intercept = math.inf if rows.approved else -math.inf
    row = Row(
        numClasses=2,
        numFeatures=encoding.width,
        interceptVector=Vectors.dense([intercept]),
        coefficientMatrix=DenseMatrix(1, encoding.width, weights, isTransposed=True),
        isMultinomial=False,
    )
    spark = rows.spark
    data = spark.createDataFrame([row])
    data = data.withColumns(
        {name: data[name].cast("int") for name in ("numClasses", "numFeatures")}
    )
    return build_spark_model(
        spark, ml.LogisticRegressionModel, estimator, {}, {"data": data}
    )


def fit_svm(rows: CachedBlocks, encoding: Encoding, estimator: Estimator) -> Model:
    """Fit a linear support vector machine using the hyperparameters of ``estimator``."""
    with closing(
        _HingeLossAggregator(rows.blocks, encoding, rows.sums_of(hinge_loss))
    ) as aggregator:
        weights, intercept = _fit(
            rows, encoding, estimator, aggregator, descent.kinked_step, 0.0
        )
    spark = rows.spark
    data = spark.createDataFrame(
        [Row(coefficients=Vectors.dense(weights), intercept=intercept)]
    )
    return build_spark_model(spark, ml.LinearSVCModel, estimator, {}, {"data": data})


def _fit(
    rows: CachedBlocks,
    encoding: Encoding,
    estimator: Estimator,
    aggregator: LossAggregator,
    line_search: descent.LineSearch,
    intercept: float,
) -> tuple[np.ndarray, float]:
    """Fit the slot weights and intercept. As in MLlib, optimize over centred features with unit weighted variance."""
    n_rows = encoding.n_rows
    means = _get_scaled_means(encoding)
    scale_factor = math.sqrt((n_rows - rows.squares / n_rows) / max(n_rows - 1, 1))

    def to_uncentred(centred: np.ndarray) -> tuple[np.ndarray, float]:
        weights = scale_factor * centred[:-1]
        return weights, float(centred[-1] - weights @ means)

    def evaluate_loss(centred: np.ndarray) -> descent.LossPoint:
        loss_and_grad = aggregator(np.append(*to_uncentred(centred))) / n_rows
        return descent.LossPoint(
            centred,
            loss_and_grad[0],
            np.append(
                scale_factor * (loss_and_grad[1:-1] - means * loss_and_grad[-1]),
                loss_and_grad[-1],
            ),
        )

    initial_params = np.append(np.zeros(encoding.width), intercept)
    return to_uncentred(
        descent.minimize(
            evaluate_loss,
            initial_params,
            line_search,
            estimator.getMaxIter(),
            estimator.getTol(),
        )
    )


def _choose_task_count(n_rows: int, n_cores: int) -> int:
    """Return the task count for the fewest full waves that fit the rows, or for a partial wave if the input is small."""
    n_waves = math.ceil(n_rows / (n_cores * _MOST_TASK_ROWS))
    return max(min(n_waves * n_cores, math.ceil(n_rows / _LEAST_TASK_ROWS)), 1)


def _get_scaled_means(encoding: Encoding) -> np.ndarray:
    return np.array([slot.scale(slot.mean) for slot in encoding.slots])


def _total(
    blocks: RDD[RunLengthBlock], summarize: Callable[[RunLengthBlock], np.ndarray]
) -> np.ndarray:
    """Sum the per-block summaries in sorted order, so that the result does not depend on how blocks are partitioned."""
    return np.sort(blocks.map(summarize).collect(), axis=0).sum(axis=0)


def _aggregate_losses_and_gradients(
    blocks: RDD[RunLengthBlock], wanted: Sequence[tuple[LossFunction, np.ndarray]]
) -> np.ndarray:
    return _total(
        blocks,
        lambda block: np.array(
            [
                compute_loss_and_gradient(loss_fn, params, block)
                for loss_fn, params in wanted
            ]
        ),
    )


def _is_high_cardinality(values: pa.Array) -> bool:
    """Check for more than ``_FEW_VALUES`` distinct values, testing a prefix first because that is usually enough."""
    return any(
        len(sample.unique()) > _FEW_VALUES
        for sample in (values[: 8 * _FEW_VALUES], values)
    )


def _run_length_encode(
    table: pa.Table, sign: int, encoding: Encoding
) -> RunLengthBlock:
    columns = {
        feature: table[PREPARED + feature].combine_chunks()
        for feature in encoding.features
    }
    row_features = [
        name for name in encoding.numbers if _is_high_cardinality(columns[name])
    ]
    run_features = [feature for feature in columns if feature not in row_features]
    codes = np.zeros((len(run_features) or 1, len(table)), np.uint16)
    for i, feature in enumerate(run_features):
        codes[i] = columns[feature].dictionary_encode().indices
    order = np.lexsort(codes)
    run_starts = np.flatnonzero(
        np.append(True, np.diff(codes.take(order, axis=1)).any(axis=0))
    )

    slot_ranges = encoding.places
    run_slots = np.zeros((len(run_features), len(run_starts)), np.int32)
    run_values = np.zeros((len(run_features), len(run_starts)))
    for i, feature in enumerate(run_features):
        feature_values = columns[feature].to_numpy()[order[run_starts]]
        if feature in encoding.modes:
            # An unseen category sets no slot, which is equivalent to adding 0 to an arbitrary slot.
            run_slots[i] = np.take([*slot_ranges[feature], 0], feature_values)
            run_values[i] = np.take(
                [*(slot.scale(1.0) for slot in encoding.slots_of(feature)), 0.0],
                feature_values,
            )
        else:
            run_slots[i], run_values[i] = slot_ranges[feature].start, feature_values
    row_slots = [slot_ranges[name].start for name in row_features]
    row_values = np.array(
        [columns[name].to_numpy()[order] for name in row_features]
    ).reshape(len(row_features), len(table))
    weights = table["weight"].to_numpy()[order]
    weights = weights.astype(np.min_scalar_type(weights.max()))
    return RunLengthBlock(
        sign,
        np.diff(run_starts, append=len(table)),
        run_slots,
        run_values,
        row_slots,
        row_values,
        weights,
    )
