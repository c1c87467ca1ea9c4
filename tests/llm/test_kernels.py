import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from barflow.llm import kernels
from barflow.llm.byte_pairs import BytePairTokenizer, read_definition, tokenizer_file
from barflow.llm.queries import COUNTING_TOKENIZER
from barflow.llm.shingles import minhash_signatures, shingle_sets
from barflow.llm.suffix_arrays import extract_excerpts
from barflow.llm.toxicity_voters import LabelingFunctions
from tests.compare import collect_sorted_tuples
from tests.llm.texts import create_documents_df, words_of


@settings(deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.text(" \t\n\x0b\x1c\xa0aZÉ😀")))
def test_tokens_do_not_cross_document_boundaries(texts):
    tokens = kernels.words(pa.array(["skipped", *texts])[1:])
    token_bytes = [
        word.encode() for word in tokens.values.take(tokens.codes).to_pylist()
    ]
    assert [
        token_bytes[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])
    ] == list(map(words_of, texts))


@pytest.mark.parametrize("blank", [[""], ["", " "]])
def test_kernels_handle_slices_with_no_words(blank):
    texts = pa.array(blank)
    assert minhash_signatures(shingle_sets(kernels.words(texts), 5), 3).shape == (
        len(blank),
        3,
    )
    assert LabelingFunctions({"none": []}).vote(texts).to_pylist() == [0] * len(blank)
    assert not len(extract_excerpts(texts, 400, 48).text)
    pre_tokens = BytePairTokenizer(
        read_definition(tokenizer_file(COUNTING_TOKENIZER))
    ).pre_tokens(texts)
    assert pre_tokens.lengths().tolist() == list(map(len, blank))


def test_text_udf_limits_slice_size_and_hashes_match_spark(spark, monkeypatch):
    def hash_slice(texts):
        assert len(texts) <= 4
        return pa.array(kernels.hash_strings(texts).view("int64"))

    monkeypatch.setattr(kernels, "SLICE_BYTES", 12)
    hashes_match = kernels.make_text_udf(lambda: hash_slice, "long")(
        F.col("text")
    ) == F.xxhash64("text")
    docs = create_documents_df(spark, [(n, f"é{n}") for n in range(60)])
    assert collect_sorted_tuples(
        docs.groupBy(hashes_match.alias("agrees")).count()
    ) == [(True, 60)]


def test_rebatch_by_key_merges_groups_spanning_batches():
    batches = (
        pa.record_batch({"seed": list(keys)}) for keys in ("aab", "bb", "bcd", "e")
    )
    rebatched = kernels.rebatch_by_key(batches, "seed")
    assert ["".join(batch["seed"].to_pylist()) for batch in rebatched] == [
        "aa",
        "bbbbc",
        "d",
        "e",
    ]
    assert list(kernels.rebatch_by_key(iter([]), "seed")) == []
