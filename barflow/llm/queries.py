"""Named queries that each apply one operator, with production settings, to the full ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.byte_pairs import tokenizer_file
from barflow.llm.class_model import fit_class_model
from barflow.llm.corpus import in_fold, read_documents, read_labels
from barflow.llm.language_id import fit_languages
from barflow.llm.near_duplicates import find_near_duplicates
from barflow.llm.packing import assemble_sequences, pack, tokenize_pieces
from barflow.llm.quality import fit_log_ratios, score_quality
from barflow.llm.repeats import remove_repeats
from barflow.llm.sentence_pieces import read_piece_model
from barflow.llm.stored import ScratchTable
from barflow.llm.token_counts import count_tokens
from barflow.llm.toxicity import fit_toxicity

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

TOXICITY_THRESHOLD = 0.5
TOKEN_LIMIT = 512

# (held-out fold, number of folds) for each model. The fold is excluded from training so it can be used for evaluation.
TOXICITY_HOLDOUT = (0, 5)
PERPLEXITY_HOLDOUT = (2, 7)
LANGUAGE_HOLDOUT = (2, 4)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction. Labels of held-out documents are not used."""
    docs = read_documents(spark, data_dir)
    score = fit_and_score_toxicity(docs, read_labels(spark, data_dir)).alias("score")
    scored = docs.select("doc_id", in_fold(*TOXICITY_HOLDOUT).alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicates(read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_manifest(read_documents(spark, data_dir))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability and perplexity under a class bigram model trained on the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*PERPLEXITY_HOLDOUT)
    scores = fit_class_model(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the token limit."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag. Documents labelled ``quality = 1`` are trusted."""
    docs = read_documents(spark, data_dir)
    trusted_ids = ScratchTable(
        read_labels(spark, data_dir).where("quality = 1").select("doc_id")
    )
    return score_quality(
        docs,
        fit_log_ratios(docs, docs.join(trusted_ids.lookup(), "doc_id", "left_semi")),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text and flag documents that match no language well enough."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    prediction = fit_languages(docs.where(~held_out)).verdict().alias("verdict")
    return docs.select("doc_id", prediction).select(
        "doc_id", held_out.alias("held_out"), "verdict.*"
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, the decoded text's SHA-256 and whether it matches the original."""
    model = read_piece_model(tokenizer_file(PIECE_MODEL))
    original_hash = F.sha2(F.coalesce("text", F.lit("")), 256).alias("original")
    encoded = read_documents(spark, data_dir).select(
        "doc_id", original_hash, model.encode(F.col("text")).alias("ids")
    )
    decoded = encoded.withColumn(
        "decoded_sha256", F.sha2(model.decode(F.col("ids")), 256)
    )
    return decoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "decoded_sha256",
        "decoded_sha256 = original AS round_trip",
    )


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long repeated passages and return each document's removal counts and the remaining text's SHA-256."""
    return remove_repeats(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def fit_and_score_toxicity(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a toxicity model on `docs`, excluding held-out labels, and return its score column for ``text``."""
    return fit_toxicity(docs, labels.where(~in_fold(*TOXICITY_HOLDOUT))).score()


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of `docs`, with token ids replaced by a CRC32 checksum."""
    pieces = tokenize_pieces(docs, tokenizer_file(PACKING_TOKENIZER))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def training_sequences(docs: DataFrame) -> DataFrame:
    """Return the packed sequences of `docs`, each with its token ids and document start offsets."""
    return assemble_sequences(
        pack(tokenize_pieces(docs, tokenizer_file(PACKING_TOKENIZER)))
    )
