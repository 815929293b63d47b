"""The operators applied to whole tables: job(spark, table_folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (
    byte_bpe,
    embedding_duplicates,
    hamming_search,
    language_model,
    license_notices,
    near_duplicates,
    quality,
    repeated_text,
    source_mix,
    token_files,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int) -> Column:
    """Which of so many even parts a document belongs to, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def _judged(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def nearest_embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest sign codes to every fiftieth embedding, among all embeddings."""
    vectors = _table(spark, folder, "embeddings")
    code = F.when(embedding_duplicates.usable("embedding"), hamming_search.sign_code("embedding"))
    codes = vectors.select("vec_id", code.alias("code"))
    return hamming_search.nearest_codes(codes, F.col("vec_id") % 50 == 0, id_col="vec_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document, with their place in the text."""
    return license_notices.license_notices(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; the labels of a fifth of the ids are held out."""
    docs, held_out = _table(spark, folder, "documents"), _remainder(5) == 0
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"), learn=~held_out)
    return _judged(toxicity.score_toxicity(docs, model), held_out, 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; the labels of a quarter of the ids are held out."""
    docs, held_out = _table(spark, folder, "documents"), _remainder(4) == 2
    model = quality.fit_quality(docs, _table(spark, folder, "labels"), learn=~held_out)
    return _judged(quality.score_quality(docs, model), held_out, 0.7)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.95 or more."""
    return embedding_duplicates.near_embeddings(_table(spark, folder, "embeddings"))


def document_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    docs = _table(spark, folder, "documents")
    sizes = docs.select("doc_id", "source", source_mix.word_count("text").alias("size"))
    mix = source_mix.mix_sources(sizes, F.col("size"))
    taken = (F.col("mix.size") * F.col("mix.times")).alias("taken")
    return mix.select("doc_id", "size", "mix.source_size", "mix.target", taken)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document in newly written token files."""
    docs = _table(spark, folder, "documents")
    return token_files.token_file_index(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing all strings of 400 bytes that occur twice leaves of every document."""
    return repeated_text.measure_repeats(_table(spark, folder, "documents"))


def document_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of what they decode to."""
    return byte_bpe.round_trip(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, with the one that stands for it."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learnt from all but a tenth of the ids."""
    docs, held_out = _table(spark, folder, "documents"), _remainder(10) == 0
    scores = language_model.score_texts(docs, ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
