"""Score bins sized so that a single task can sort each one."""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlab.functions.literals import array_literal
from loanlab.functions.numbers import is_finite
from loanlab.operators.binning import bucketize
from loanlab.operators.ordering import BLOCK_BITS

# Use one bin per shuffle partition, but none smaller than a block of sorted rows, as each bin adds a row per group.
MIN_BAND_SCORES = 2**BLOCK_BITS
# Without binning, each distinct score is shuffled this many times: to count, sort and sum.
_SHUFFLES_PER_SCORE = 3


class ScoreBins(NamedTuple):
    """Score bins, where bin k has the inclusive upper bound ``edges[k]`` and is sorted in ``parts[k]`` salt buckets.

    Only a skewed score with several bins' worth of rows is salted, and it gets a dedicated bin.
    """

    edges: list[float]
    parts: list[int]

    @classmethod
    def of(cls, scores_df: DataFrame) -> ScoreBins | None:
        """Build bins of roughly equal size, or return None if ties are so common that pre-aggregating may shuffle less.

        The approximate statistics only affect how rows are shuffled, never the result.
        """
        n_partitions = int(
            scores_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        probabilities = array_literal(
            (i / n_partitions for i in range(n_partitions)), "double"
        )
        agg_exprs = (
            F.count("*"),
            F.approx_count_distinct("score"),
            F.percentile_approx("score", probabilities, 4 * n_partitions),
        )
        n_rows, n_distinct, quantiles = (
            scores_df.filter(is_finite("score")).agg(*agg_exprs).first()
        )
        if n_distinct * _SHUFFLES_PER_SCORE <= n_rows:
            return None
        step = math.ceil(n_partitions * MIN_BAND_SCORES / n_rows)
        edge_counts = Counter(quantiles[step::step])
        skew_lower_edges = (
            math.nextafter(score, -math.inf)
            for score, n_bins in edge_counts.items()
            if n_bins > 1
        )
        edges = sorted({*edge_counts, *skew_lower_edges, sys.float_info.max})
        return cls(edges, [edge_counts.get(edge, 1) for edge in edges])

    def coarsen(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Replace each ``score`` with its bin index and store the within-bin rank correction in ``_lead``.

        Summed over a group's bin, ``_lead`` equals the concordant minus the discordant (approved, rejected) pairs.
        Tied pairs cancel out, so equal scores can be split across salt buckets arbitrarily.
        """
        binned_df = bucketize(
            df.withColumn("_band", F.col("score")), {"_band": self.edges[:-1]}
        )
        salt = (
            F.spark_partition_id()
            % array_literal(self.parts, "int")[F.col("_band").cast("int")]
        )
        running_window = Window.partitionBy(*by, "_band", "_part").orderBy("score")
        # Count opposite-label rows at or below this score: positive for an approved row, negative for a rejected one.
        net_concordance = F.col("label") * F.count("label").over(
            running_window
        ) - F.sum("label").over(running_window)
        ranked_df = binned_df.withColumn("_part", salt).withColumn(
            "_lead", net_concordance
        )
        return ranked_df.drop("score", "_part").withColumnRenamed("_band", "score")
