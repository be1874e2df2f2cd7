"""Train the five classifiers and score applications with them.

A fit can scan its input hundreds of times, so rows with identical features and label are deduplicated and weighted by
their count. Trees use binned numeric features, which bounds their input size regardless of the number of
applications. MLlib's random forest needs one row per application because it bootstraps whole rows, so tree models
on large tables are trained by :mod:`loanlab.operators.ensembles`. For linear models nearly all rows are distinct,
so large tables are packed into compact blocks and fitted by :mod:`loanlab.operators.margins`.

On large tables, both model families share one scan to aggregate the training rows and one to score the labelled rows.
"""

from __future__ import annotations

import logging
import math
import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml import classification as ml
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.concurrency import (
    CachedRowLimiter,
    SharedContext,
    get_compute_partition_count,
    map_concurrently,
)
from loanlab.errors import MixedModelsError, TrainingError
from loanlab.frames import narrow_batches, require_columns, union_all
from loanlab.functions.digits import pack_bits, fits_in_bigint
from loanlab.functions.loans import is_labelled, label
from loanlab.functions.numbers import probability
from loanlab.operators import ensembles, margins
from loanlab.operators.copies import (
    KEY,
    partition_weighted_rows,
    partition_key_counts,
    explode_weighted_rows,
    split_rows_and_key_counts,
)
from loanlab.operators.features import Encoding, FeatureEncoder, FeaturePreparation
from loanlab.operators.histograms import pack_blocks
from loanlab.operators.votes import approval_probability
from loanlab.settings import Settings
from loanlab.workspace import materialize

log = logging.getLogger(__name__)

MODEL_TYPES = {
    "logistic_regression": ml.LogisticRegressionModel,
    "decision_tree": ml.DecisionTreeClassificationModel,
    "random_forest": ml.RandomForestClassificationModel,
    "linear_svm": ml.LinearSVCModel,
    "boosted_trees": ml.GBTClassificationModel,
}
TREE_MODELS = ("decision_tree", "random_forest", "boosted_trees")

# Decision thresholds: a model predicts approval when the score exceeds its threshold.
APPROVAL_LIMITS = dict.fromkeys(MODEL_TYPES, 0.5) | {"linear_svm": 0.0}

# Each task adds overhead to a pass, so a fit uses sqrt(rows / N) tasks, where N is roughly the number of rows the
# model can process in the overhead time of one task. No task holds more than _MAX_TASK_SLOTS feature values.
_ROWS_WORTH_A_TASK = {
    "logistic_regression": 50_000,
    "decision_tree": 10_000,
    "random_forest": 1_500,
    "linear_svm": 50_000,
    "boosted_trees": 10_000,
}
_MAX_TASK_SLOTS = 20_000_000

# Up to this many labelled rows, tree models are fitted by MLlib, which needs no Python workers.
MLLIB_TREE_ROWS = 500_000
# Above that limit: the training function and the number of distinct rows per task for each tree model.
_GROWERS = {
    "decision_tree": (ensembles.grow_tree, 500_000),
    "random_forest": (ensembles.grow_forest, 100_000),
    "boosted_trees": (ensembles.grow_boosted, 1_000_000),
}

# The equivalent limit for linear models. With a high-cardinality category they always use MLlib's sparse vectors.
MLLIB_LINEAR_ROWS = 500_000
_PACKED_FITS = {
    "logistic_regression": margins.fit_logistic,
    "linear_svm": margins.fit_svm,
}
_PACKED_ROWS_PER_VECTOR = 4

# MLlib caches training rows, about 150 bytes each for a linear model. Fits wait if they would exceed this budget.
CACHED_ROWS_PER_CORE = 3_500_000
_row_cache_budget = CachedRowLimiter()

# Declaring two classes saves each fit a scan, and keeps its output vectors at length 2 when only one class occurs.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class FittedModel(NamedTuple):
    """A fitted classifier and its feature encoder."""

    encoder: FeatureEncoder
    classifier: Model


@dataclass(frozen=True)
class TrainedModels:
    """Models fitted on the same data and error messages for failed fits, both keyed by model name."""

    fits: Mapping[str, FittedModel]
    failures: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_pipelines(cls, *pipelines: PipelineModel) -> TrainedModels:
        """Rebuild the models from the :meth:`pipeline` outputs of one training run, restoring shared encoders."""
        fits = {}
        for pipeline in pipelines:
            encoder, model = pipeline.stages
            shared_encoder = next(
                (
                    fit.encoder
                    for fit in fits.values()
                    if fit.encoder.encoding == encoder.encoding
                ),
                encoder,
            )
            (name,) = (
                name
                for name, model_type in MODEL_TYPES.items()
                if isinstance(model, model_type)
            )
            fits[name] = FittedModel(shared_encoder, model)
        first_encoding, *other_encodings = (
            fit.encoder.encoding.plain() for fit in fits.values()
        )
        if any(other != first_encoding for other in other_encodings):
            raise MixedModelsError(
                f"{', '.join(fits)} were not fitted together; save them again in one run"
            )
        return cls(fits)

    @property
    def encoding(self) -> Encoding:
        """The first model's encoding. Its row count, inputs and slot names are the same for all models."""
        return next(iter(self.fits.values())).encoder.encoding

    def pipeline(self, name: str) -> PipelineModel:
        """Return the named classifier and its encoder as a pipeline that can be saved."""
        return PipelineModel(list(self.fits[name]))

    def score(self, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``model``, ``keep_cols``, ``score`` and ``prediction`` per model and batch or streaming input row.

        The score is the probability of approval, or the signed margin for the support vector machine.
        """
        return union_all(
            _score(encoder.prepare(rows), encoder, models, keep_cols)
            for encoder, models in self._families()
        )

    def cases(self, rows: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Score the labelled rows as :meth:`score` does, adding ``label`` for the evaluation metrics."""
        labelled_df = rows.filter(is_labelled()).withColumn("label", label())
        if not rows.isStreaming and (
            encoder_pair := _find_shared_scan_encoders(
                [encoder for encoder, _ in self._families()]
            )
        ):
            linear_encoder, tree_encoder = encoder_pair
            models = {name: fit.classifier for name, fit in self.fits.items()}
            prepared_df = linear_encoder.prepare(
                labelled_df, tree_encoder.encoding.edges
            )
            scored_df = _with_batch_scores(
                prepared_df,
                tree_encoder.encoding,
                models,
                tree_encoder.encoding.added_bin_counts,
            )
            return _build_predictions(
                scored_df, linear_encoder, models, [*keep_cols, "label"]
            )

        def score_family(
            encoder: FeatureEncoder, models: Mapping[str, Model]
        ) -> DataFrame:
            if keep_cols or encoder.encoding.edges is None:
                return _score(
                    encoder.prepare(labelled_df), encoder, models, [*keep_cols, "label"]
                )
            scored_df = _score(
                count_binned_rows(rows, encoder), encoder, models, ["label", "weight"]
            )
            return explode_weighted_rows(scored_df).drop("weight", "copy")

        return union_all(score_family(*family) for family in self._families())

    def _families(self) -> list[tuple[FeatureEncoder, dict[str, Model]]]:
        # Models with the same encoder share a scan. One row-wise scan for all would exceed the JVM's compile limit.
        by_encoder = defaultdict(dict)
        for name, (encoder, model) in self.fits.items():
            by_encoder[encoder][name] = model
        return list(by_encoder.items())


class TrainingSet:
    """Labelled rows deduplicated on their prepared features and ``label``, with the row count as ``weight``.

    Bagging and boosting address rows by position. Partitioning and row order are determined by the data alone, so
    models are independent of file layout and cluster size. The data is materialized to shared storage, with one
    column per feature regardless of slot count, so partitions are recovered unchanged after an executor is lost.
    If ``is_packed`` is true, each record in ``rows`` is a packed block of rows.

    If its output from :func:`_aggregate_in_shared_scan` is passed as ``aggregated_df``, ``labelled_df`` is not scanned.
    """

    def __init__(
        self,
        labelled_df: DataFrame,
        encoder: FeatureEncoder,
        aggregated_df: DataFrame | None = None,
    ):
        self.encoder = encoder
        encoding = encoder.encoding
        prepared_df = encoder.prepare(labelled_df).select(
            label().cast("double").alias("label"), *encoding.prepared
        )
        n_partitions = _choose_partition_count(encoding)
        cardinalities = _get_column_cardinalities(encoding)
        self.is_packed = encoding.scaled and _is_packable(encoding)
        if self.is_packed:
            self._dealt = (
                _pack_and_materialize(prepared_df, encoding)
                if aggregated_df is None
                else aggregated_df
            )
        elif aggregated_df is None:
            self._dealt = partition_weighted_rows(
                prepared_df, n_partitions, cardinalities
            )
        else:
            self._dealt = partition_key_counts(
                aggregated_df, n_partitions, cardinalities, dict(prepared_df.dtypes)
            )
        self._rows = self._size = self._blocks = None
        self._writing = threading.RLock()
        self._cache_limit = (
            CACHED_ROWS_PER_CORE
            * labelled_df.sparkSession.sparkContext.defaultParallelism
        )
        self._runs = SharedContext(self._cached_runs)
        if self.is_packed:
            self._rows = self._dealt
        elif _is_packable(encoding):
            self._tree_blocks()
        else:
            self._rows = self._dealt = materialize(self._dealt)

    @property
    def rows(self) -> DataFrame:
        """The training rows. Materialized lazily for tree models on large tables, whose trainers do not need them."""
        with self._writing:
            if self._rows is None:
                self._rows = materialize(self._dealt)
            return self._rows

    @property
    def size(self) -> int:
        """The number of records in ``rows``."""
        with self._writing:
            if self._size is None:
                self._size = self.rows.count()
            return self._size

    def fit(self, name: str, settings: Settings) -> FittedModel:
        """Fit the named classifier on this training set."""
        encoding = self.encoder.encoding
        if self.is_packed:
            with self._runs as cached_blocks:
                return FittedModel(
                    self.encoder,
                    _PACKED_FITS[name](
                        cached_blocks, encoding, classifier(name, settings)
                    ),
                )
        is_large = encoding.n_rows > MLLIB_TREE_ROWS
        if (
            is_large
            and name in _GROWERS
            and ensembles.trees_per_job(encoding, settings.tree_depth)
        ):
            train_fn, rows_per_task = _GROWERS[name]
            blocks_df, n_rows = self._tree_blocks()
            return FittedModel(
                self.encoder,
                train_fn(
                    blocks_df,
                    encoding,
                    classifier(name, settings),
                    math.ceil(n_rows / rows_per_task),
                ),
            )
        if name == "random_forest":
            train_df = explode_weighted_rows(self.rows)
        else:
            train_df = self.rows.coalesce(_choose_task_count(name, self.size, encoding))
        vectors_df = train_df.select(
            self.encoder.vector().alias("features"),
            "label",
            F.col("weight").cast("double"),
        )
        # With two-class metadata and single-class data, logistic regression approves everyone, even if all labels are 0.
        if name != "logistic_regression":
            vectors_df = vectors_df.withMetadata("label", _TWO_CLASSES)
        with _row_cache_budget.holding(self.size, self._cache_limit):
            model = classifier(name, settings).fit(vectors_df)
        if getattr(model, "hasSummary", False):
            # Drop the summary: it would be sent to every scoring task along with its session, which Spark 4.1
            # cannot serialize once any query in it has observed metrics.
            model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
        return FittedModel(self.encoder, model)

    @contextmanager
    def _cached_runs(self) -> Iterator[margins.CachedBlocks]:
        """Cache the packed rows in executor memory, to be shared by both linear models."""
        packed_df = self.rows
        encoding = self.encoder.encoding
        reservation = _row_cache_budget.holding(
            encoding.n_rows // _PACKED_ROWS_PER_VECTOR, self._cache_limit
        )
        with reservation, margins.cached(packed_df, encoding) as cached_blocks:
            yield cached_blocks

    def _tree_blocks(self) -> tuple[DataFrame, int]:
        """Return the tree trainers' input blocks and their total row count, packing them once for all tree models."""
        with self._writing:
            if self._blocks is None:
                with narrow_batches(self._dealt.sparkSession):
                    blocks_df = materialize(
                        pack_blocks(self._dealt, self.encoder.encoding.bin_counts)
                    )
                self._blocks = blocks_df, blocks_df.agg(F.sum("size")).first()[0]
            return self._blocks


def classifier(name: str, settings: Settings) -> Estimator:
    """Create the named estimator, configured for the weighted rows of a :class:`TrainingSet`."""
    weight_params = {"weightCol": "weight"}
    linear_params = {"tol": settings.tolerance, **weight_params}
    # MLlib may reserve a bin for zeros even when there are none.
    tree_params = {
        "maxDepth": settings.tree_depth,
        "maxBins": settings.tree_bins + 1,
        "seed": settings.seed,
        **weight_params,
    }
    match name:
        case "logistic_regression":
            return ml.LogisticRegression(
                maxIter=settings.logistic_iterations, **linear_params
            )
        case "decision_tree":
            return ml.DecisionTreeClassifier(**tree_params)
        case "random_forest":
            return ml.RandomForestClassifier(
                numTrees=settings.forest_trees, **tree_params
            )
        case "linear_svm":
            return ml.LinearSVC(maxIter=settings.svm_iterations, **linear_params)
        case "boosted_trees":
            return ml.GBTClassifier(
                maxIter=settings.boosting_rounds,
                stepSize=settings.boosting_step,
                **tree_params,
            )
    raise ValueError(f"unknown model {name}")


def train(
    applications: DataFrame, settings: Settings, report_failures: bool = False
) -> TrainedModels:
    """Fit the feature encoders, then fit ``settings.models`` concurrently, on the labelled ``applications``.

    By default, any failed fit raises ``TrainingError``. Callers that surface ``failures`` to the user can set
    ``report_failures`` to get the remaining models instead, provided at least one succeeds.
    """
    labelled_df, base_encoder = _fit_base_encoder(applications, settings)
    spark = applications.sparkSession

    def fit_encoder(for_trees: bool) -> FeatureEncoder:
        return (
            base_encoder.with_bins(labelled_df, settings.tree_bins)
            if for_trees
            else base_encoder.with_scales(labelled_df)
        )

    encoders = map_concurrently(
        spark, fit_encoder, {name in TREE_MODELS for name in settings.models}
    )
    encoder_pair = _find_shared_scan_encoders(encoders)
    aggregated_by_encoder = (
        dict(
            zip(
                encoder_pair,
                _aggregate_in_shared_scan(labelled_df, *encoder_pair),
                strict=True,
            )
        )
        if encoder_pair
        else {}
    )

    def fit_family(encoder: FeatureEncoder) -> dict[str, FittedModel | Exception]:
        model_names = [
            name
            for name in settings.models
            if (name in TREE_MODELS) != encoder.encoding.scaled
        ]
        training_set = TrainingSet(
            labelled_df, encoder, aggregated_by_encoder.get(encoder)
        )
        fits = map_concurrently(
            spark, lambda name: _try_fit(training_set, name, settings), model_names
        )
        return dict(zip(model_names, fits, strict=True))

    family_results = map_concurrently(spark, fit_family, encoders)
    results = {
        name: result for family in family_results for name, result in family.items()
    }
    errors = {
        name: result
        for name, result in results.items()
        if isinstance(result, Exception)
    }
    if errors and (not report_failures or len(errors) == len(results)):
        raise TrainingError(f"failed to fit {', '.join(errors)}") from next(
            iter(errors.values())
        )
    fits = {name: results[name] for name in settings.models if name not in errors}
    return TrainedModels(fits, {name: str(error) for name, error in errors.items()})


def build_tree_training_set(applications: DataFrame, settings: Settings) -> TrainingSet:
    """Build a binned training set from the labelled rows, reusable across tree models of different sizes."""
    labelled_df, base_encoder = _fit_base_encoder(applications, settings)
    return TrainingSet(
        labelled_df, base_encoder.with_bins(labelled_df, settings.tree_bins)
    )


def count_binned_rows(rows: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Deduplicate labelled rows on their bins and ``label``, with the count as ``weight``, so trees score each once."""
    prepared_df = encoder.prepare(rows.filter(is_labelled())).select(
        label().alias("label"), *encoder.encoding.prepared
    )
    return partition_weighted_rows(
        prepared_df,
        get_compute_partition_count(rows.sparkSession),
        _get_column_cardinalities(encoder.encoding),
    )


def _get_column_cardinalities(encoding: Encoding) -> dict[str, int] | None:
    return None if encoding.edges is None else {"label": 2, **encoding.bin_counts}


def _choose_task_count(name: str, size: int, encoding: Encoding) -> int:
    """Return the task count for a fit, as a power of two so that partitions coalesce evenly."""
    tasks_for_speed = math.sqrt(size / _ROWS_WORTH_A_TASK[name])
    tasks_for_memory = (
        size
        * (len(encoding.features) if encoding.is_sparse else encoding.width)
        / _MAX_TASK_SLOTS
    )
    return 2 ** int(math.log2(max(tasks_for_speed, 2 * tasks_for_memory, 1)))


def _choose_partition_count(encoding: Encoding) -> int:
    """Return the largest task count among the models that use this encoding."""
    model_names = (
        name for name in MODEL_TYPES if (name in TREE_MODELS) != encoding.scaled
    )
    return max(
        _choose_task_count(name, encoding.n_rows, encoding) for name in model_names
    )


def _is_packable(encoding: Encoding) -> bool:
    return not encoding.wide and encoding.n_rows > (
        MLLIB_LINEAR_ROWS if encoding.scaled else MLLIB_TREE_ROWS
    )


def _pack_and_materialize(prepared_df: DataFrame, encoding: Encoding) -> DataFrame:
    with narrow_batches(prepared_df.sparkSession):
        return materialize(
            margins.pack_rows(prepared_df, encoding, _choose_partition_count(encoding))
        )


def _find_shared_scan_encoders(
    encoders: Sequence[FeatureEncoder],
) -> tuple[FeatureEncoder, FeatureEncoder] | None:
    """Return the (linear, tree) encoder pair if both can share a scan of the same large table, otherwise None."""
    if sorted(encoder.encoding.scaled for encoder in encoders) != [False, True]:
        return None
    tree_encoder, linear_encoder = sorted(
        encoders, key=lambda encoder: encoder.encoding.scaled
    )
    tree_encoding = tree_encoder.encoding
    linear_encoding = linear_encoder.encoding
    are_compatible = (
        tree_encoding.plain() == linear_encoding.plain()
        and _is_packable(tree_encoding)
        and _is_packable(linear_encoding)
    )
    return (
        (linear_encoder, tree_encoder)
        if are_compatible and fits_in_bigint(_get_column_cardinalities(tree_encoding))
        else None
    )


def _aggregate_in_shared_scan(
    labelled_df: DataFrame, linear_encoder: FeatureEncoder, tree_encoder: FeatureEncoder
) -> tuple[DataFrame, DataFrame]:
    """Compute the linear models' packed rows and the tree models' key counts in one scan and one shuffle."""
    linear_encoding = linear_encoder.encoding
    tree_encoding = tree_encoder.encoding
    key = pack_bits({"label": 2, **tree_encoding.added_bin_counts}).alias(KEY)
    prepared_df = (
        linear_encoder.prepare(labelled_df, tree_encoding.edges)
        .withColumn("label", label())
        .select("label", *linear_encoding.prepared, key)
    )
    return split_rows_and_key_counts(
        _pack_and_materialize(prepared_df, linear_encoding)
    )


def _fit_base_encoder(
    applications: DataFrame, settings: Settings
) -> tuple[DataFrame, FeatureEncoder]:
    """Return the labelled rows and an encoder with fitted fill values and categories, but no scaling or binning."""
    labelled_df = require_columns(applications, ["loan_status"]).filter(is_labelled())
    encoder = FeaturePreparation(settings, scaled=False).fit(labelled_df)
    if encoder.encoding.n_rows == 0:
        raise TrainingError("there are no decided applications to train on")
    return labelled_df, encoder


def _score(
    rows: DataFrame,
    encoder: FeatureEncoder,
    models: Mapping[str, Model],
    keep_cols: Sequence[str],
) -> DataFrame:
    rows = rows.select(*keep_cols, *encoder.encoding.prepared)
    if tree_models := {
        name: model for name, model in models.items() if name in TREE_MODELS
    }:
        rows = _with_tree_scores(rows, encoder, tree_models)
    return _build_predictions(rows, encoder, models, keep_cols)


def _build_predictions(
    rows: DataFrame,
    encoder: FeatureEncoder,
    models: Mapping[str, Model],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return one prediction per model and prepared row. ``rows`` must already contain the tree models' scores."""
    for name, model in models.items():
        if name not in TREE_MODELS:
            # A weighted sum avoids building a vector and stays within whole-stage codegen.
            margin = sum(
                encoder.weighted_terms(model.coefficients).values(),
                F.lit(model.intercept),
            )
            rows = rows.withColumn(
                name, margin if name == "linear_svm" else probability(margin)
            )
    stack_args = ", ".join(
        f"'{name}', {name}, int({name} > {APPROVAL_LIMITS[name]})" for name in models
    )
    scored_df = rows.select(
        *keep_cols,
        F.expr(f"stack({len(models)}, {stack_args}) AS (model, score, prediction)"),
    )
    return scored_df.select("model", *keep_cols, "score", "prediction")


def _with_tree_scores(
    rows: DataFrame, encoder: FeatureEncoder, models: Mapping[str, Model]
) -> DataFrame:
    """Add a score column named after each model. Models trained on large tables score in batches, except on streams."""
    encoding = encoder.encoding
    if encoding.n_rows > MLLIB_TREE_ROWS and not rows.isStreaming:
        return _with_batch_scores(rows, encoding, models, encoding.bin_counts)
    rows = rows.withColumn("features", encoder.vector())
    for name, model in models.items():
        rows = model.transform(rows).select(
            *rows.columns, vector_to_array(F.col("probability"))[1].alias(name)
        )
    return rows


def _with_batch_scores(
    rows: DataFrame,
    encoding: Encoding,
    models: Mapping[str, Model],
    bin_counts: Mapping[str, int],
) -> DataFrame:
    """Add a score column for each tree model in ``models``, using the binned columns named in ``bin_counts``."""
    spark = rows.sparkSession
    tree_names = [name for name in models if name in TREE_MODELS]
    scores = map_concurrently(
        spark,
        lambda name: approval_probability(spark, models[name], encoding, bin_counts),
        tree_names,
    )
    return rows.withColumns(dict(zip(tree_names, scores, strict=True)))


def _try_fit(
    rows: TrainingSet, name: str, settings: Settings
) -> FittedModel | Exception:
    try:
        return rows.fit(name, settings)
    except (Py4JJavaError, PySparkException) as error:
        log.error("%s failed to fit: %s", name, error)
        return error
