"""Pipeline that turns raw documents into token ids packed into training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.concurrency import repartition_scan
from loanlab.llm.decontamination import drop_contaminated
from loanlab.llm.near_duplicates import drop_near_duplicates
from loanlab.llm.packing import pack_pieces
from loanlab.llm.personal_data import mask_personal_data
from loanlab.llm.quality import fit_quality_model, filter_labelled_good
from loanlab.llm.queries import CONTEXT_TOKENS, checksummed_pieces
from loanlab.sources.tables import read_table
from loanlab.workspace import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and resemble those labelled good."""
    return fit_quality_model(
        docs, filter_labelled_good(docs, read_table(spark, sf_dir, "labels"))
    ).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking documents with 80% five-word shingle overlap."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark test item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def anonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in all documents and recompute ``n_chars`` if the column is present."""
    masked_df = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars",
        F.ifnull(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids, training sequence and offset within that sequence."""
    return pack_pieces(checksummed_pieces(docs), CONTEXT_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", anonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, repartition_scan(docs), sf_dir))
    return docs
