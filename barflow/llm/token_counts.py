"""Count tokens without materializing token ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.byte_pairs import BytePairTokenizer, read_definition
from barflow.llm.kernels import byte_lengths, make_text_udf
from barflow.llm.stored import ScratchTable
from barflow.llm.vocabulary import FREQUENT_TERMS, count_terms, sum_over_terms


def count_tokens(
    docs: DataFrame, tokenizer_path: str, frequent_terms: int = FREQUENT_TERMS
) -> DataFrame:
    """Return each document's ``doc_id``, UTF-8 size (``n_bytes``) and BPE token count (``n_tokens``).

    Tokens are counted once per distinct pre-token in the corpus. Those counts are joined to each document's
    pre-token frequencies and summed. A special token's string counts as one token.

    Returns one row per input row, including duplicates and null ids. Null or empty texts have zero bytes and
    zero tokens, long texts are not truncated, and empty input yields no rows.
    """
    definition = read_definition(tokenizer_path)

    def make_counter():
        count = BytePairTokenizer(definition).count_pieces
        return lambda terms: pa.array(
            [count(term) for term in terms.to_numpy(zero_copy_only=False)], pa.int32()
        )

    def make_pre_tokenizer():
        pre_tokenize = BytePairTokenizer(definition).pre_tokens
        return lambda texts: (pre_tokenize(texts), {"n_bytes": byte_lengths(texts)})

    pre_tokens = count_terms(docs, lambda: BytePairTokenizer(definition).pre_tokens)
    token_counts = ScratchTable(
        pre_tokens.withColumn(
            "n_tokens", make_text_udf(make_counter, "int")(F.col("term"))
        )
    )
    doc_totals = sum_over_terms(
        docs, token_counts.rows, make_pre_tokenizer, ["n_bytes"], frequent_terms
    )
    return doc_totals.select(
        "doc_id", F.col("n_bytes").cast("long"), F.col("n_tokens").cast("long")
    )
