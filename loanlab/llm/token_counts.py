"""Count tokens per document without materializing the document's token IDs."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.documents import select_keyed_texts
from loanlab.llm.terms import EncodedTerms, count_terms, sum_term_values
from loanlab.llm.tokenizer import PieceTokenizer
from loanlab.workspace import materialize_to_parquet


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row.

    Each distinct pre-token in the corpus is tokenized once. A document's count is the sum of frequency times token
    count over its pre-tokens. A special token in the text counts as one token; no special tokens are added.

    Null text is treated as empty. Rows with a null or duplicate ID are counted independently, like any other row.
    Other columns are ignored, and an empty input gives an empty result.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(PieceTokenizer(tokenizer_file))

    @F.arrow_udf("long")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        tokenize = tokenizer.value.pieces
        return pa.array(
            [len(tokenize(pre_token)) for pre_token in pre_tokens.to_pylist()],
            pa.int64(),
        )

    def pre_tokenize(texts: pa.Array) -> EncodedTerms:
        return tokenizer.value.pre_tokens(texts)

    def analyze_batch(batch: pa.RecordBatch) -> tuple[EncodedTerms, Sequence]:
        return pre_tokenize(batch["text"]), (
            batch["doc_id"],
            pc.binary_length(batch["text"]),
        )

    texts_df = select_keyed_texts(docs).select("doc_id", "text")
    vocab_df = materialize_to_parquet(
        count_terms(texts_df, pre_tokenize).withColumn("n_tokens", count_pieces("term"))
    )
    counts_df = sum_term_values(
        texts_df, vocab_df, ["n_tokens"], analyze_batch, "doc_id long, n_bytes long"
    )
    return counts_df.withColumn("n_tokens", F.col("n_tokens").cast("long"))
