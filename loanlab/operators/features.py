"""Build feature vectors from loan applications: impute, derive features, one-hot encode, and scale or bin.

Imputation values and categories are fitted in one scan and scales or bins in a second, regardless of column count.
Encoding is a projection with no shuffles or Python UDFs, plus a join for each categorical column with too many values
to inline in the query plan. The estimator and encoder are standard ``pyspark.ml`` stages, so the encoder can be saved
and loaded in a ``PipelineModel`` with a classifier. It also supports streaming DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vector, VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlab.columns import DERIVED_FROM
from loanlab.errors import EncodingError
from loanlab.frames import create_literal_df, require_columns
from loanlab.functions.literals import array_literal
from loanlab.functions.loans import income_features
from loanlab.functions.numbers import finite, finite_columns
from loanlab.operators.binning import compute_bin_edges, bucketize
from loanlab.operators.categories import (
    CategoryDictionary,
    category_index,
    join_category_lookup,
    one_hot,
)
from loanlab.operators.imputation import mean_from_stats, compute_column_stats
from loanlab.settings import DEFAULTS, Settings

# Prefix of the columns that FeatureEncoder.prepare adds.
PREPARED = "_prepared_"
_BIN = "_bin_"
_HEIGHT = "_height_"
_FILLED = "_filled_"

# Vectors with more slots than this are sparse. The per-row cost is higher, but independent of cardinality.
DENSE_SLOTS = 128

# Added to every slot of a binned vector. MLlib's split finding infers the weight of a slot's zeros from a sample of
# its nonzero values. With weighted rows it can conclude that there are no zeros and miss the split that separates them.
BINNED_OFFSET = 1.0


class FeatureSlot(NamedTuple):
    """A vector position for a numeric feature or one categorical ``value``, with its unscaled statistics."""

    feature: str
    value: str | None = None
    mean: float | None = None
    std: float | None = None

    @property
    def name(self) -> str:
        """The slot name, e.g. ``loan_amount`` or ``property_area=Rural``."""
        return self.feature if self.value is None else f"{self.feature}={self.value}"

    def scale(self, value: float | Column) -> float | Column:
        """Divide a number or column by the slot's standard deviation, or return 0 if the slot is constant."""
        return value / self.std if self.std else 0.0


class Encoding(NamedTuple):
    """Encoder state fitted on ``n_rows`` rows.

    ``means`` and ``modes`` impute missing inputs; a mode of None disables imputation for that column. If ``scaled``,
    slots are divided by their standard deviation. If ``edges`` is set, numeric features are binned and all slots are
    shifted by ``BINNED_OFFSET``. ``slots`` excludes high-cardinality features; ``wide`` stores only their cardinality.
    """

    n_rows: int
    means: Mapping[str, float]
    modes: Mapping[str, str | None]
    slots: Sequence[FeatureSlot]
    wide: Mapping[str, int]
    scaled: bool = False
    edges: Mapping[str, Sequence[float]] | None = None

    @property
    def inputs(self) -> list[str]:
        """The input columns required for encoding."""
        return [*self.means, *self.modes]

    @property
    def numbers(self) -> list[str]:
        """The numeric feature names. Each takes one slot at the start of the vector."""
        return [slot.feature for slot in self.slots if slot.value is None]

    @property
    def features(self) -> list[str]:
        """All feature names, numeric followed by categorical."""
        return [*self.numbers, *self.modes]

    @property
    def prepared(self) -> list[str]:
        """The columns added by :meth:`FeatureEncoder.prepare`: one per feature, plus ``wide`` scale factors."""
        scale_cols = [_HEIGHT + category for category in self.wide if self.scaled]
        return [*(PREPARED + feature for feature in self.features), *scale_cols]

    @property
    def places(self) -> dict[str, range]:
        """The range of vector indices for each feature."""
        sizes = (
            self.wide.get(feature) or len(self.slots_of(feature))
            for feature in self.features
        )
        slot_bounds = pairwise(accumulate(sizes, initial=0))
        return {
            feature: range(*bounds)
            for feature, bounds in zip(self.features, slot_bounds, strict=True)
        }

    @property
    def bin_counts(self) -> dict[str, int]:
        """Bins per prepared column; requires ``edges``. A categorical feature's last bin holds unknown values."""
        return {
            PREPARED + name: len(self.edges.get(name, slot_range)) + 1
            for name, slot_range in self.places.items()
        }

    @property
    def added_bin_counts(self) -> dict[str, int]:
        """``bin_counts`` keyed by the column names another encoder's ``prepare`` produces when given these edges."""
        names = [
            *(_BIN + name for name in self.numbers),
            *(PREPARED + category for category in self.modes),
        ]
        return dict(zip(names, self.bin_counts.values(), strict=True))

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return len(self.slots) + sum(self.wide.values())

    @property
    def is_sparse(self) -> bool:
        """Whether to emit sparse vectors. Always false for tree models, as MLlib would densify every row anyway."""
        return self.width > DENSE_SLOTS and self.edges is None

    def plain(self) -> Encoding:
        """Return a copy with the same imputation values and categories, but no scaling or binning."""
        slots = [
            FeatureSlot(slot.feature) if slot.value is None else slot
            for slot in self.slots
        ]
        return self._replace(slots=slots, scaled=False, edges=None)

    def slots_of(self, feature: str) -> list[FeatureSlot]:
        """Return a feature's slots in order, or an empty list for a high-cardinality feature."""
        return [slot for slot in self.slots if slot.feature == feature]


def get_numeric_inputs(settings: Settings) -> list[str]:
    """Return the source columns required by the numeric features."""
    source_cols = (
        name
        for feature in settings.number_features
        for name in DERIVED_FROM.get(feature, [feature])
    )
    return list(dict.fromkeys(source_cols))


def get_input_columns(settings: Settings) -> list[str]:
    """Return the source columns required by all features."""
    return [*get_numeric_inputs(settings), *settings.category_features]


class FeatureEncoder(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Applies an :class:`Encoding`. ``transform`` adds the ``features`` vector and leaves other columns unchanged.

    ``wide_values`` is the lookup table for high-cardinality features, with ``column_name``, ``value``, ``idx``,
    ``mean`` and ``std`` for each slot. It is saved alongside the encoding.
    """

    state = Param(Params._dummy(), "state", "the fields of the encoding")
    wide_values: DataFrame | None = None

    @classmethod
    def of(cls, encoding: Encoding, lookup_df: DataFrame | None) -> FeatureEncoder:
        """Create an encoder that applies ``encoding``."""
        encoder = cls()
        encoder.set(encoder.state, encoding._asdict())
        encoder.wide_values = lookup_df
        return encoder

    def write(self) -> _EncoderWriter:
        return _EncoderWriter(self)

    @classmethod
    def read(cls) -> _EncoderReader:
        return _EncoderReader(cls)

    @property
    def encoding(self) -> Encoding:
        """The fitted encoding."""
        state = self.getOrDefault(self.state)
        return Encoding(**state)._replace(
            slots=[FeatureSlot(*fields) for fields in state["slots"]]
        )

    def with_scales(self, rows: DataFrame) -> FeatureEncoder:
        """Return an encoder that scales slots to unit variance. ``rows`` must be this encoder's training data."""
        base = self.encoding.plain()
        numeric = _build_numeric_slots(self._plain_numbers(rows), base.numbers)
        return self.of(
            base._replace(slots=[*numeric, *base.slots[len(numeric) :]], scaled=True),
            self.wide_values,
        )

    def with_bins(self, rows: DataFrame, bins: int) -> FeatureEncoder:
        """Return an encoder that bins numeric features using edges fitted on ``rows``. Trees only need bin indices."""
        edges = compute_bin_edges(
            self._plain_numbers(rows), self.encoding.numbers, bins
        )
        return self.of(
            self.encoding._replace(scaled=False, edges=edges), self.wide_values
        )

    def prepare(
        self, rows: DataFrame, edges: Mapping[str, Sequence[float]] | None = None
    ) -> DataFrame:
        """Add a ``PREPARED`` column per feature, holding its numeric slot value or category index.

        If given the ``edges`` of an encoding with the same imputation values and categories, also add its bin columns.
        """
        encoding = self.encoding
        require_columns(rows, encoding.inputs)
        index_cols = {}
        for category, mode in encoding.modes.items():
            if category in encoding.wide:
                output_cols = {
                    PREPARED + category: (F.col("idx"), encoding.wide[category])
                }
                if encoding.scaled:
                    output_cols[_HEIGHT + category] = (
                        F.try_divide(F.lit(1.0), "std"),
                        0.0,
                    )
                rows = join_category_lookup(
                    rows, category, self.wide_values, output_cols, if_null=mode
                )
            else:
                values = [slot.value for slot in encoding.slots_of(category)]
                index_cols[PREPARED + category] = category_index(
                    category, values, if_null=mode
                )
        return _prepare_numeric_features(rows, encoding, edges).withColumns(index_cols)

    def slot_array(self) -> Column:
        """Return the feature vector of a prepared row as an ``array<double>`` column."""
        encoding = self.encoding
        offset = 0.0 if encoding.edges is None else BINNED_OFFSET
        numeric_exprs = (f"`{PREPARED}{name}` + {offset}" for name in encoding.numbers)
        arrays = [F.expr(f"array({', '.join(numeric_exprs)})")]
        for category in encoding.modes:
            on_value = self._heights(category) if encoding.scaled else 1.0 + offset
            arrays.append(
                one_hot(
                    F.col(PREPARED + category),
                    len(encoding.places[category]),
                    on_value,
                    unset=offset,
                )
            )
        return F.concat(*arrays)

    def vector(self) -> Column:
        """Return the feature vector of a prepared row as an MLlib vector column for the classifiers."""
        encoding = self.encoding
        if not encoding.is_sparse:
            return array_to_vector(self.slot_array())
        entries = [
            (F.lit(pos), F.col(PREPARED + name))
            for pos, name in enumerate(encoding.numbers)
        ]
        for category in encoding.modes:
            index = F.col(PREPARED + category)
            slot_range = encoding.places[category]
            entries.append(
                (
                    F.when(index < len(slot_range), index + slot_range.start),
                    self._height(category),
                )
            )
        pairs = F.array(
            *(
                F.struct(pos.alias("place"), value.alias("value"))
                for pos, value in entries
            )
        )
        active = F.filter(pairs, lambda entry: entry["place"].isNotNull())
        fields = {
            "type": F.lit(0),
            "size": F.lit(encoding.width),
            "indices": active["place"],
            "values": active["value"],
        }
        vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
            "vector"
        )
        # Spark has no built-in function to construct a sparse vector, so round-trip its fields through JSON.
        return F.from_json(
            F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
        )["vector"]

    def weighted_terms(self, weights: Vector) -> dict[str, Column]:
        """Return each feature's dot product of weights and scaled slots, as an expression over prepared rows."""
        encoding, terms = self.encoding, {}
        for feature, slot_range in encoding.places.items():
            coefs = weights.toArray()[slot_range.start : slot_range.stop].tolist()
            prepared = F.col(PREPARED + feature)
            if feature in encoding.modes:
                terms[feature] = F.get(
                    array_literal([*coefs, 0.0], "double"), prepared
                ) * self._height(feature)
            else:
                terms[feature] = coefs[0] * prepared
        return terms

    def slot_rows(self, spark: SparkSession) -> DataFrame:
        """Return a row per ``slot`` with its name (``feature``), ``source`` feature, unscaled ``mean`` and ``std``."""
        encoding = self.encoding
        indices = (
            i
            for name, slot_range in encoding.places.items()
            if name not in encoding.wide
            for i in slot_range
        )
        rows = [
            (i, s.name, s.feature, s.mean, s.std)
            for i, s in zip(indices, encoding.slots, strict=True)
        ]
        slots_df = create_literal_df(
            spark,
            rows,
            "slot int, feature string, source string, mean double, std double",
        )
        for category in encoding.wide:
            slot, name = F.col("idx") + encoding.places[category].start, F.concat(
                F.lit(f"{category}="), "value"
            )
            category_df = self.wide_values.filter(F.col("column_name") == category)
            slots_df = slots_df.union(
                category_df.select(slot, name, "column_name", "mean", "std")
            )
        return slots_df

    def encode(self, rows: DataFrame) -> DataFrame:
        """Like ``transform``, but ``features`` is a plain ``array<double>``."""
        return (
            self.prepare(rows)
            .withColumn("features", self.slot_array())
            .drop(*self.encoding.prepared)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            self.prepare(dataset)
            .withColumn("features", self.vector())
            .drop(*self.encoding.prepared)
        )

    def _heights(self, category: str) -> Column | list[float]:
        """Return scaled one-hot values as a list by category index, or as a column for a high-cardinality feature."""
        if category in self.encoding.wide:
            return F.col(_HEIGHT + category)
        return [slot.scale(1.0) for slot in self.encoding.slots_of(category)]

    def _height(self, category: str) -> Column:
        """Return the value of a prepared row's active one-hot slot for ``category``."""
        on_values = self._heights(category) if self.encoding.scaled else F.lit(1.0)
        if isinstance(on_values, Column):
            return on_values
        return F.get(array_literal([*on_values, 0.0], "double"), PREPARED + category)

    def _plain_numbers(self, rows: DataFrame) -> DataFrame:
        base = self.encoding.plain()
        numeric_cols = (F.col(PREPARED + name).alias(name) for name in base.numbers)
        return _prepare_numeric_features(rows, base).select(*numeric_cols)


class _EncoderWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.encoding.wide:
            self.instance.wide_values.write.parquet(f"{path}/wide_values")


class _EncoderReader(DefaultParamsReader):
    def load(self, path: str) -> FeatureEncoder:
        encoder = super().load(path)
        if encoder.encoding.wide:
            encoder.wide_values = self.sparkSession.read.parquet(f"{path}/wide_values")
        return encoder


class FeaturePreparation(Estimator):
    """Fits a :class:`FeatureEncoder` using only the dataset passed to ``fit``.

    All numeric inputs are imputed, including incomes, because one missing income would otherwise corrupt a whole slot.
    Nulls in categorical columns outside ``mode_filled`` are not imputed and activate no one-hot slot.
    """

    def __init__(self, settings: Settings = DEFAULTS, scaled: bool = True):
        super().__init__()
        self.settings = settings
        self.scaled = scaled

    def _fit(self, dataset: DataFrame) -> FeatureEncoder:
        settings = self.settings
        require_columns(dataset, get_input_columns(settings))
        numeric_cols = get_numeric_inputs(settings)
        categorical_cols = settings.category_features
        stats_df = compute_column_stats(
            dataset, numeric_cols, categorical_cols
        ).withColumn("mean", mean_from_stats())
        dictionary = CategoryDictionary.of(stats_df, categorical_cols, "n_values")
        wide_sizes = {
            name: size
            for name, size in dictionary.sizes.items()
            if name not in dictionary.listed
        }
        most_frequent = {
            name: values[0] for name, values in dictionary.listed.items() if values
        }
        n_cells = sum(entry.n_values + entry.n_missing for entry in dictionary.fetched)
        if wide_sizes:
            summary = (
                dictionary.table.groupBy("column_name")
                .agg(F.min_by("value", "idx"), F.sum("n_values"))
                .collect()
            )
            most_frequent |= {name: value for name, value, _ in summary}
            n_cells += sum(n_values for *_, n_values in summary)
        n_rows = n_cells // len(get_input_columns(settings))

        observed_means = {entry.column_name: entry.mean for entry in dictionary.fetched}
        means = {name: observed_means.get(name) or 0.0 for name in numeric_cols}
        modes = {
            name: most_frequent.get(name) if name in settings.mode_filled else None
            for name in categorical_cols
        }

        categorical_slots, lookup_df = _build_categorical_slots(
            dictionary, modes, n_rows
        )
        slots = [*map(FeatureSlot, settings.number_features), *categorical_slots]
        encoder = FeatureEncoder.of(
            Encoding(n_rows, means, modes, slots, wide_sizes), lookup_df
        )
        return encoder.with_scales(dataset) if self.scaled else encoder


def build_slot_table(spark: SparkSession, encoder: FeatureEncoder) -> DataFrame:
    """Return a scaling encoder's slots with their names and unscaled statistics."""
    return encoder.slot_rows(spark).drop("source")


def scale_numeric_columns(rows: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Divide each column by its sample standard deviation. Nulls are preserved, and constant columns become 0."""
    rows = rows.withColumns(finite_columns(numeric_cols))
    scaled = {
        slot.name: slot.scale(F.col(slot.name))
        for slot in _build_numeric_slots(rows, numeric_cols)
    }
    return rows.withColumns(
        {name: F.when(F.isnotnull(name), value) for name, value in scaled.items()}
    )


def validate_features() -> Column:
    """Return the ``features`` array column, failing the job if it contains a null, NaN or infinite value."""
    is_finite = (F.array_min("features") > -math.inf) & (
        F.array_max("features") < math.inf
    )
    # array_contains returns null, not false, when the value is absent and the array contains a null.
    no_nulls = ~F.array_contains("features", math.inf)
    error = F.raise_error("a feature vector holds a null or a non-finite number")
    return F.when(is_finite & no_nulls, F.col("features")).otherwise(error)


def _prepare_numeric_features(
    rows: DataFrame,
    encoding: Encoding,
    extra_edges: Mapping[str, Sequence[float]] | None = None,
) -> DataFrame:
    imputed = {
        _FILLED + name: finite(name, mean) for name, mean in encoding.means.items()
    }
    derived = {
        _FILLED + name: value
        for name, value in income_features(_FILLED).items()
        if name in encoding.numbers
    }
    prepared = {}
    edges = {
        PREPARED + name: bin_edges for name, bin_edges in (encoding.edges or {}).items()
    }
    for slot in encoding.slots[: len(encoding.numbers)]:
        source_col = _FILLED + slot.feature
        # Imputed inputs are finite, but their sum or ratio can still overflow.
        value = finite(source_col, 0.0) if source_col in derived else F.col(source_col)
        prepared[PREPARED + slot.feature] = (
            F.lit(slot.scale(value)) if encoding.scaled else value
        )
        if extra_edges:
            prepared[_BIN + slot.feature], edges[_BIN + slot.feature] = (
                value,
                extra_edges[slot.feature],
            )
    rows = (
        rows.withColumns(imputed)
        .withColumns(derived)
        .withColumns(prepared)
        .drop(*imputed, *derived)
    )
    return bucketize(rows, edges) if edges else rows


def _build_numeric_slots(
    rows: DataFrame, numeric_cols: Sequence[str]
) -> list[FeatureSlot]:
    # Rounding error can give a constant column a tiny standard deviation, and dividing by it would yield huge values.
    moments_sql = "array(coalesce(avg({0}), 0), if(min({0}) < max({0}), stddev_samp({0}), 0)) AS {0}"
    stats = rows.selectExpr(
        *(moments_sql.format(f"`{name}`") for name in numeric_cols)
    ).first()
    if overflow_cols := [
        name for name in numeric_cols if not all(map(math.isfinite, stats[name]))
    ]:
        raise EncodingError(
            f"values are too large to scale in: {', '.join(overflow_cols)}"
        )
    return [FeatureSlot(name, None, *stats[name]) for name in numeric_cols]


def _build_categorical_slots(
    dictionary: CategoryDictionary, modes: Mapping[str, str | None], n_rows: int
) -> tuple[list[FeatureSlot], DataFrame | None]:
    """Build the inline slots and the high-cardinality lookup table, deriving each mean and std from value counts."""
    counts = {
        (entry.column_name, entry.value): entry.n_values + entry.n_missing
        for entry in dictionary.fetched
    }
    imputed_counts = {
        name: 0 if mode is None else counts.get((name, None), 0)
        for name, mode in modes.items()
    }

    def compute_variance(count: float | Column) -> float | Column:
        return count / n_rows * (n_rows - count) / max(n_rows - 1, 1)

    slots = []
    for name, values in dictionary.listed.items():
        for index, value in enumerate(values):
            count = counts[name, value] + (imputed_counts[name] if index == 0 else 0)
            slots.append(
                FeatureSlot(
                    name, value, count / n_rows, math.sqrt(compute_variance(count))
                )
            )
    if dictionary.table is None:
        return slots, None
    n_imputed = F.create_map(
        *(F.lit(item) for pair in imputed_counts.items() for item in pair)
    )[F.col("column_name")]
    count = F.col("n_values") + F.when(F.col("idx") == 0, n_imputed).otherwise(0)
    moments = (count / n_rows).alias("mean"), F.sqrt(compute_variance(count)).alias(
        "std"
    )
    return slots, dictionary.table.select("column_name", "value", "idx", *moments)
