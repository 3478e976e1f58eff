"""The operators applied to the tables of a folder, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import language_model, lines, mixing, neighbours, packing, quality, simhash, supervision, surrogates, toxicity, whitening


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048
    tokens, with a checksum of the piece's token ids."""
    pieces = packing.pack_documents(_read(spark, source_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs sources 1, 2, 3."""
    mixed = mixing.mix_sources(_read(spark, source_dir, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.simhash_components(_read(spark, source_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that match an earlier one."""
    return lines.drop_repeated_lines(_read(spark, source_dir, "documents")).select("doc_id", "text", "removed_lines")


def _held_out(modulus: int, remainder: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of being toxic for every document, with a quarter of the
    labelled documents held out of training."""
    documents, labels = _read(spark, source_dir, "documents"), _read(spark, source_dir, "labels")
    model = toxicity.train_toxicity(documents, labels.where(~_held_out(4, 2)))
    scored = documents.select(
        "doc_id", _held_out(4, 2).alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of good quality for every document, with a fifth of the
    labelled documents held out of training."""
    documents, labels = _read(spark, source_dir, "documents"), _read(spark, source_dir, "labels")
    model = quality.train_quality(documents, labels.where(~_held_out(5, 0)))
    scored = documents.select(
        "doc_id", _held_out(5, 0).alias("held_out"), quality.quality_score(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """log10 probability of every document under a model of nine tenths of them."""
    scored = language_model.score_texts(_read(spark, source_dir, "documents"), ~_held_out(10, 0))
    return scored.select(
        F.col("id").alias("doc_id"), (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    found = neighbours.nearest_neighbours(_read(spark, source_dir, "embeddings"), F.col("id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def personal_data_surrogates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates."""
    key = os.environ.get("SURROGATE_KEY", "set SURROGATE_KEY to a secret of your own")
    return surrogates.replace_personal_data(_read(spark, source_dir, "documents"), key).select("doc_id", "text", "replaced")


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable vector on the four largest principal components. A squared
    deviation beyond 64 bits is null."""
    found = whitening.whiten(_read(spark, source_dir, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", "explained", "identity_error",
    )


def quality_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every document is kept by rules whose accuracy is estimated
    without labels, with the figures that some of them look at."""
    judged = supervision.judge_quality(_read(spark, source_dir, "documents"))
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"]
    return judged.select(F.col("id").alias("doc_id"), *figures)
