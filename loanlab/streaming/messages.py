"""Scoring and deduplication of the streaming application feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.functions.loans import scorecard
from loanlab.settings import Settings
from loanlab.sources.tables import FEED, stream_table


def stream_scored_feed(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Stream the feed, including duplicates, with the scorecard's ``score`` and ``prediction`` added."""
    return stream_table(spark, data_dir, FEED, settings.files_per_batch).withColumns(
        scorecard()
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Emit each ``event_id`` once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a message to one task, causing skew when a producer is stuck in
    a retry loop. Partial aggregation collapses them before the shuffle. The aggregation also tracks each message's min
    and max batch timestamp, which are equal only for new messages. A replayed batch keeps its original timestamp.
    """
    payload_aggs = (
        F.first(name).alias(name) for name in messages.columns if name != "event_id"
    )
    return (
        messages.withColumn("_batch_time", F.current_timestamp())
        .groupBy("event_id")
        .agg(*payload_aggs, F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .select(*messages.columns)
    )
