"""Test the jobs on the sample tables, and the pipeline end to end on a corpus with one test case per stage."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanlab.frames import create_literal_df
from loanlab.llm import queries, queries_sql
from loanlab.llm.__main__ import main
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows
from tests.test_recovery import drop_shuffle_outputs_and_cached_blocks

SQL_BY_QUERY = {
    queries.language_model_scores: queries_sql.WORD_COUNT_SCORES,
    queries.quality_verdicts: queries_sql.QUALITY_COUNTS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_job_matches_reference_sql_before_and_after_executor_loss(
    spark, small_dir, job
):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(SQL_BY_QUERY[job]).to_arrow_table()
    actual_df = job(spark, small_dir).select(expected.column_names)
    for _ in range(2):
        assert_same_rows(
            actual_df.collect(), [tuple(row.values()) for row in expected.to_pylist()]
        )
        drop_shuffle_outputs_and_cached_blocks(spark)


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    main(["page_main_texts", small_dir, str(tmp_path / "articles")])
    articles_df = spark.read.parquet(str(tmp_path / "articles")).filter(
        "n_chars = length(text) AND n_chars > 0"
    )
    assert (
        articles_df.count() == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = generate_text("original", 200)
    benchmark_item = generate_text("item", 25)
    email_body = generate_text("letter")
    rows = [
        (1, original),
        (2, "too short"),
        (3, replace_words(original, [100])),
        (4, f"{generate_text('leaky')} {benchmark_item}"),
        # The email address is synthetic.
        (5, f"{email_body} someone@mail.example"),
    ]
    docs_df = documents(
        spark, [*rows, *make_edge_case_rows()], clashing=True
    ).withColumn("n_chars", F.length("text"))
    tables = {
        "documents": docs_df,
        "labels": docs_df.select("doc_id", F.lit(1).alias("quality")),
        "benchmark": create_literal_df(
            spark, [(1, benchmark_item)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    valid_edge_case_rows = {
        row for row in make_edge_case_rows() if len((row[1] or "").split()) >= 50
    }
    expected_docs_df = documents(
        spark, [(1, original), (5, f"{email_body} [EMAIL]"), *valid_edge_case_rows]
    )
    content_columns = ["doc_id", "piece", "length", "ids", "ids_crc32"]
    actual_df = corpus_pipeline.run(spark, str(tmp_path)).select(content_columns)
    assert_same_rows(
        actual_df.collect(),
        queries.checksummed_pieces(expected_docs_df).select(content_columns).collect(),
    )
