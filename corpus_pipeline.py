"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, table_folder) and returns the documents it keeps,
with their columns unchanged; the last one returns token ids. run() writes the
result of every stage as Parquet and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.llm.byte_bpe import encode_documents
from courtside.llm.jobs import tokenizer_file
from courtside.llm.near_duplicates import without_near_duplicates
from courtside.llm.repeated_text import without_repeats
from courtside.llm.source_mix import mixed_rows, word_count
from courtside.llm.toxicity import fit_toxicity, without_toxic
from courtside.session import new_run_dir


# Passages of fifty words or more are cut; they take more bytes than this in all but the tersest prose.
PASSAGE_WORDS, PASSAGE_BYTES = 50, 240


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the folder's labels, does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return without_toxic(docs, fit_toxicity(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages of fifty words or more that occur more than once."""
    return without_repeats(docs, length=PASSAGE_BYTES, words=PASSAGE_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mixed_rows(docs, word_count("text"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document: doc_id, n_tokens, ids."""
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{target}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
