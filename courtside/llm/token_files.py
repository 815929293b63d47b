"""Token-id files: shards of concatenated ids with Elias-Fano document boundaries.

A table of token files is a Parquet folder with one row per shard, in document
order: `part` and `shard` (the order), `n_docs`, `n_tokens`, and three blobs.
`ids` holds the token ids of all documents of the shard back to back, in 16 or 32
bits each (`id_bytes`), `boundaries` the offset at which each document ends, and
`doc_ids` the documents' ids as 64-bit integers (`no_id` lists rows without one).
Spark writes the folder on any store and commits only whole files.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm import elias_fano
from courtside.llm.byte_bpe import text_slices
from courtside.sources.scratch import Scratch

SHARD_TOKENS = 4 << 20
SCHEMA = (
    "part int, shard int, n_docs long, n_tokens long, id_bytes int, "
    "ids binary, boundaries binary, doc_ids binary, no_id binary"
)
CACHED_WORDS = 1_200_000
CACHED_CHARS = 40
JOINED_WORDS = 512
# A sign that stands alone between joined words; words that hold it go alone.
MARK = "\x01"


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins across spaces."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.kind = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        self.mark = self._ids([MARK])[0]
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.kind) for x in found]

    def _learn(self, words: list[str]) -> None:
        """Encode many words as few long texts and cut the ids at the marks."""
        plain = [word for word in words if MARK not in word]
        groups = [plain[i : i + JOINED_WORDS] for i in range(0, len(plain), JOINED_WORDS)]
        for group, ids in zip(groups, self._ids([f" {MARK} ".join(group) for group in groups])):
            cuts = np.flatnonzero(ids == self.mark[0])
            if len(self.mark) == 1 and len(cuts) == len(group) - 1:
                data, size = ids.tobytes(), self.kind.itemsize
                starts = [0, *((cuts + 1) * size).tolist()]
                stops = [*(cuts * size).tolist(), len(data)]
                self.known.update((w, data[a:b]) for w, a, b in zip(group, starts, stops))
            else:
                self.known.update((w, x.tobytes()) for w, x in zip(group, self._ids(group)))
        odd = [word for word in words if MARK in word]
        self.known.update((w, x.tobytes()) for w, x in zip(odd, self._ids(odd)))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [re.split("[ \n]", text) for text in texts]
        new = list(set(chain.from_iterable(split)).difference(self.known))
        self._learn(new)
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word in new:
            if len(word) > CACHED_CHARS:
                self.known.pop(word, None)


@lru_cache(maxsize=2)
def load(path: str) -> WordEncoder:
    """One encoder per worker process and tokenizer file."""
    return WordEncoder(path)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode docs in ascending id order and write them as token files under path.

    end_id follows the ids of every document. Null and empty texts have only the
    end id; rows without an id come first, rows with equal ids in text order.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")
    )
    scratch = Scratch(docs.sparkSession, "encoded-texts")
    encoded = rows.mapInArrow(
        lambda batches: _encoded(batches, tokenizer_path, end_id), "doc_id long, text_hash long, ids binary"
    )
    encoded = scratch.save(encoded, "ids")
    order = ["doc_id", "text_hash"]
    encoded = encoded.repartitionByRange(*order).sortWithinPartitions(*order, "ids")
    shards = encoded.select(F.spark_partition_id().alias("part"), "doc_id", "ids").mapInArrow(
        lambda batches: _shards(batches, tokenizer_path), SCHEMA
    )
    shards.write.option("compression", "zstd").parquet(path)
    scratch.remove()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files.

    start counts the ids of all documents before it, over all shards; ids_crc32
    is the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    # Offsets of parts and of shards within a part: one short row per shard.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.select("part", "shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("offset"))
    starts = shards.join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("offset")).alias("base"))
    found = files.mapInArrow(
        _documents, "part int, shard int, doc_id long, offset long, n_tokens long, ids_crc32 long"
    )
    return found.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_index(docs: DataFrame, tokenizer_path: str, end_id: int, **columns) -> DataFrame:
    """Write docs as token files of this run and return what read_token_files finds in them."""
    scratch = Scratch(docs.sparkSession, "token-files")
    path = f"{scratch.folder}/shards"
    write_token_files(docs, path, tokenizer_path, end_id, **columns)
    return scratch.finish(read_token_files(docs.sparkSession, path))


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = load(tokenizer_path)
    end = np.array([end_id], encoder.kind).tobytes()
    for batch in batches:
        row = 0
        for texts in text_slices(batch.column("text")):
            ids = pa.array([data + end for data in encoder.encode(texts)], pa.binary())
            columns = [batch.column(i).slice(row, len(texts)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, ids], ["doc_id", "text_hash", "ids"])
            row += len(texts)


def _shards(batches: Iterator[pa.RecordBatch], tokenizer_path: str) -> Iterator[pa.RecordBatch]:
    kind = load(tokenizer_path).kind
    held: list[bytes] = []
    doc_ids: list[int | None] = []
    part = shard = size = 0
    for batch in batches:
        part = batch.column("part")[0].as_py() if batch.num_rows else part
        for doc_id, data in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
            held.append(data.as_py())
            doc_ids.append(doc_id)
            size += len(held[-1])
            if size >= SHARD_TOKENS * kind.itemsize:
                yield _shard(part, shard, held, doc_ids, kind)
                held, doc_ids, size, shard = [], [], 0, shard + 1
    if held:
        yield _shard(part, shard, held, doc_ids, kind)


def _shard(part: int, shard: int, held: list[bytes], doc_ids: list, kind: np.dtype) -> pa.RecordBatch:
    stops = np.cumsum([len(x) for x in held]) // kind.itemsize
    row = {
        "part": part,
        "shard": shard,
        "n_docs": len(held),
        "n_tokens": int(stops[-1]),
        "id_bytes": kind.itemsize,
        "ids": b"".join(held),
        "boundaries": elias_fano.encode(stops),
        "doc_ids": np.array([x or 0 for x in doc_ids], "<i8").tobytes(),
        "no_id": np.array([i for i, x in enumerate(doc_ids) if x is None], "<u4").tobytes(),
    }
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
            stops = elias_fano.Offsets(row["boundaries"]).all().astype(np.int64)
            starts = np.concatenate(([0], stops[:-1]))
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, stops)]
            no_id = np.zeros(len(stops), bool)
            no_id[np.frombuffer(row["no_id"], "<u4")] = True
            columns = [
                pa.array(np.full(len(stops), row["part"], np.int32)),
                pa.array(np.full(len(stops), row["shard"], np.int32)),
                pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=no_id),
                pa.array(starts),
                pa.array(stops - starts),
                pa.array(sums, pa.int64()),
            ]
            names = ["part", "shard", "doc_id", "offset", "n_tokens", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(columns, names)
