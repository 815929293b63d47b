"""Removal of long byte strings that occur more than once in a corpus.

The corpus is parsed into phrases by a rolling hash, so that repeated text is
parsed alike wherever it stands. Whole repeated phrases are found by counting
in the phrase dictionary. Only phrases that share their trigger but not their
content need a closer look: their suffixes are put into corpus order up to the
wanted length, where repeated strings share a rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.arrow_text import POWERS, byte_codes, mix, pieces
from courtside.sources.scratch import Scratch

# Bytes of a trigger's window as a share of the wanted length.
TRIGGER_SHARE = 0.32
CODES = byte_codes(21)
PHRASES = "trigger long, content long, text_hash long, first long, last long, copies long"
SPANS = "text_hash long, start long, stop long"
# Phrases of one trigger that a task orders together; more are counted by string.
GROUP_LIMIT = 2000
BLOCK_BYTES = 1 << 20


def repeated_spans(docs: DataFrame, scratch: Scratch, text_col: str = "text", length: int = 400) -> DataFrame:
    """(text_hash, spans): the repeated byte ranges of every distinct text that has any.

    A range covers each string of length bytes that also starts anywhere else
    in the column, in the same text too. Texts are UTF-8 bytes; text_hash is
    xxhash64 of the text. The (start, stop) ranges may overlap.
    """
    texts = docs.select(F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    texts = texts.where(F.octet_length("text") >= length)
    parsed = scratch.save(texts.mapInArrow(lambda batches: _parse(batches, length), PHRASES), "parse")
    phrases = parsed.where("trigger is not null")
    met = phrases.groupBy("trigger").agg(F.sum("copies").alias("met")).where("met > 1").select("trigger")
    phrases = scratch.save(phrases.join(met, "trigger"), "phrases")
    dictionary = phrases.groupBy("trigger", "content").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("text_hash", "first", "last")).alias("place")
    )
    dictionary = scratch.save(dictionary, "dictionary")
    repeated = dictionary.where("copies > 1").select("trigger", "content")
    whole = phrases.join(repeated, ["trigger", "content"]).select(
        "text_hash", F.col("first").alias("start"), (F.col("last") + length).alias("stop")
    )
    inside = parsed.where("trigger is null").select(
        "text_hash", F.col("first").alias("start"), F.col("last").alias("stop")
    )
    spans = whole.unionByName(inside).unionByName(_partly_repeated(texts, dictionary, length))
    return spans.distinct().groupBy("text_hash").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def measure_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Per row of docs, what removing its repeated strings takes away and leaves.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 of the remaining bytes. Null texts count as empty.
    """
    scratch = Scratch(docs.sparkSession, "repeated-text")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    joined = _with_spans(rows, repeated_spans(docs, scratch, text_col, length), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    measured = joined.select("doc_id", "text", "_spans").mapInArrow(
        _measure, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
    return scratch.finish(measured)


def without_repeats(docs: DataFrame, text_col: str = "text", length: int = 400, words: int = 0) -> DataFrame:
    """docs with every repeated string cut from the text, all rows and columns kept.

    Repeated stretches of fewer than words words stay. A character that is cut in
    part goes as a whole. Null texts stay null; of repeated rows each loses the text
    it shares with the others; an empty table gives an empty one.
    """
    scratch = Scratch(docs.sparkSession, "repeated-text")
    spans = scratch.finish(repeated_spans(docs, scratch, text_col, length))
    joined = _with_spans(docs, spans, text_col)
    position = joined.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(position)
            changed = []
            for text, data, runs in _runs(texts, batch.column(batch.num_columns - 1)):
                runs = [(start, stop) for start, stop in runs if len(data[start:stop].split()) >= words]
                changed.append(b"".join(_kept(data, runs)).decode("utf-8", "ignore") if runs else text)
            columns = [*batch.columns[:-1]]
            columns[position] = pa.array(changed, texts.type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return joined.mapInArrow(cut, docs.schema)


def _with_spans(docs: DataFrame, spans: DataFrame, text_col: str) -> DataFrame:
    spans = spans.select(F.col("text_hash").alias("_text_hash"), F.col("spans").alias("_spans"))
    return docs.join(spans, F.xxhash64(docs[text_col]) == F.col("_text_hash"), "left").drop("_text_hash")


def _parse(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Phrases of each text: runs of strings of the given length with a common trigger.

    The trigger of a string is the leftmost of its windows with the lowest
    rolling hash, so it depends on nothing outside the string:
    equal strings have equal triggers, at the same distance, and no string is
    cut in two. Every phrase gets the hash of its trigger and of its content.
    A phrase that recurs within its text is given once, with its number of
    copies; the others go out as ready byte ranges, without a trigger.
    """
    window = int(TRIGGER_SHARE * length)
    for batch in batches:
        hashes = batch.column("text_hash").to_numpy()
        for row, data, bounds in pieces(batch.column("text")):
            up, down = POWERS.upto(len(data) + 1)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(CODES[data] * up[: len(data)], out=sums[1:])
            windows = len(data) - window + 1
            rolled = mix((sums[window:] - sums[:windows]) * down[:windows])
            bits = np.uint64(max(len(data).bit_length(), 1))
            lowest = (rolled >> bits << bits) | np.arange(windows, dtype=np.uint64)
            reach, wanted = 1, length - window + 1
            while reach < wanted:
                step = min(reach, wanted - reach)
                lowest = np.minimum(lowest[:-step], lowest[step:])
                reach += step
            trigger = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(trigger)]
            valid = np.arange(len(trigger)) + length <= bounds[owner + 1]
            new = np.ones(len(trigger), bool)
            new[1:] = (trigger[1:] != trigger[:-1]) | (owner[1:] != owner[:-1]) | ~valid[:-1]
            first = np.flatnonzero(new & valid)
            ending = np.ones(len(trigger), bool)
            ending[:-1] = new[1:] | ~valid[1:]
            last = np.flatnonzero(ending & valid)
            content = mix((sums[last + length] - sums[first]) * down[first])
            yield from _phrase_rows(rolled[trigger[first]], content, owner[first], first, last, bounds, hashes[row:], length)


def _phrase_rows(trigger, content, owner, first, last, bounds, hashes, length) -> Iterator[pa.RecordBatch]:
    order = np.lexsort((first, content, owner))
    same = (content[order][1:] == content[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    leads = np.flatnonzero(np.concatenate(([True], ~same))) if len(order) else order
    copies = np.diff(np.append(leads, len(order)))
    again = np.sort(order[1:][same])
    start, stop = first[again], last[again] + length
    # Ranges of one text that touch become one.
    far = np.maximum.accumulate(stop) if len(stop) else stop
    apart = np.ones(len(again), bool)
    apart[1:] = (start[1:] > far[:-1]) | (owner[again][1:] != owner[again][:-1])
    begins = np.flatnonzero(apart)
    ends = np.append(begins[1:], len(again))[: len(begins)] - 1
    lead = order[leads]
    spans = again[begins]
    places = np.concatenate((owner[lead], owner[spans]))
    mask = np.concatenate((np.zeros(len(lead), bool), np.ones(len(spans), bool)))
    columns = [
        pa.array(np.concatenate((trigger[lead], trigger[spans])).view(np.int64), mask=mask),
        pa.array(np.concatenate((content[lead], content[spans])).view(np.int64), mask=mask),
        pa.array(hashes[places]),
        pa.array(np.concatenate((first[lead], start[begins])) - bounds[places]),
        pa.array(np.concatenate((last[lead], far[ends])) - bounds[places]),
        pa.array(np.concatenate((copies, np.ones(len(spans), np.int64)))),
    ]
    yield pa.RecordBatch.from_arrays(columns, ["trigger", "content", "text_hash", "first", "last", "copies"])


def _partly_repeated(texts: DataFrame, dictionary: DataFrame, length: int) -> DataFrame:
    """Repeated ranges of phrases that occur once but share their trigger with others."""
    rivals = dictionary.groupBy("trigger").agg(F.count("*").alias("rivals")).where("rivals > 1")
    wanted = dictionary.join(rivals, "trigger").select(
        "trigger", "rivals", (F.col("copies") == 1).alias("single"), "place.*"
    )
    one = texts.dropDuplicates(["text_hash"])
    cut = F.expr(f"substring(cast(text as binary), cast(first + 1 as int), cast(last - first + {length} as int))")
    phrases = one.join(wanted, "text_hash").select(
        "trigger", "rivals", "single", "text_hash", "first", cut.alias("phrase")
    )
    few = phrases.where(F.col("rivals") <= GROUP_LIMIT).drop("rivals")
    ordered = few.repartition("trigger").sortWithinPartitions("trigger")
    ordered = ordered.mapInArrow(lambda batches: _order_blocks(batches, length), SPANS)
    many = phrases.where(F.col("rivals") > GROUP_LIMIT)
    strings = many.mapInArrow(
        lambda batches: _strings(batches, length), "string binary, single boolean, text_hash long, start long"
    )
    repeated = strings.groupBy("string").agg(F.count("*").alias("met")).where("met > 1").select("string")
    found = strings.where("single").join(repeated, "string")
    counted = found.select("text_hash", "start", (F.col("start") + length).alias("stop"))
    return ordered.unionByName(counted)


def _order_blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Order the phrases of whole triggers together, about BLOCK_BYTES at a time."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        triggers = batch.column("trigger").to_numpy()
        cuts = [0, *(np.flatnonzero(triggers[1:] != triggers[:-1]) + 1).tolist(), batch.num_rows]
        if held and held[-1].num_rows and triggers[0] != held[-1].column("trigger")[-1].as_py() and size > BLOCK_BYTES:
            yield _ordered_spans(held, length)
            held, size = [], 0
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if start and size > BLOCK_BYTES:
                yield _ordered_spans(held, length)
                held, size = [], 0
            part = batch.slice(start, stop - start)
            held.append(part)
            size += (stop - start) * 2 * length
    if held:
        yield _ordered_spans(held, length)


def _ordered_spans(held: list[pa.RecordBatch], length: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(held).combine_chunks()
    phrases = pa.concat_arrays(table.column("phrase").chunks)
    data = np.frombuffer(b"".join(phrases.to_pylist()), np.uint8)
    sizes = np.array([len(x) for x in phrases.to_pylist()], np.int64)
    stops = np.cumsum(sizes)
    ranks = suffix_ranks(data, length)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(data)) + length <= stops[owner]
    places = np.flatnonzero(inside)
    _, code, count = np.unique(ranks[places], return_inverse=True, return_counts=True)
    single = table.column("single").to_numpy()
    hit = places[(count[code] > 1) & single[owner[places]]]
    edge = np.ones(len(hit) + 1, bool)
    edge[1:-1] = (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0)
    first, last = hit[edge[:-1]], hit[edge[1:]]
    base = table.column("first").to_numpy()[owner[first]] - (stops - sizes)[owner[first]]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(table.column("text_hash").to_numpy()[owner[first]]),
            pa.array(first + base),
            pa.array(last + base + length),
        ],
        ["text_hash", "start", "stop"],
    )


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix by its first length bytes; equal beginnings share a rank.

    Suffixes are sorted by eight bytes, then by the pair of ranks at a distance,
    which doubles the ordered length until it is reached.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.zeros(len(data), np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i : i + len(data)]
    ranks = np.unique(words, return_inverse=True)[1]
    reach = 8
    while reach < length:
        step = min(reach, length - reach)
        later = np.zeros(len(data), np.int64)
        later[: len(data) - step] = ranks[step:] + 1
        ranks = np.unique(ranks * (len(data) + 1) + later, return_inverse=True)[1]
        reach += step
    return ranks


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A digest of every string of the given length in phrases of a very common trigger."""
    for batch in batches:
        for row in batch.to_pylist():
            phrase = row["phrase"]
            starts = range(len(phrase) - length + 1)
            digests = [hashlib.md5(phrase[i : i + length]).digest() for i in starts]
            columns = [
                pa.array(digests, pa.binary()),
                pa.array([row["single"]] * len(digests), pa.bool_()),
                pa.array([row["text_hash"]] * len(digests), pa.int64()),
                pa.array([row["first"] + i for i in starts], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["string", "single", "text_hash", "start"])


def _runs(texts: pa.Array, spans: pa.Array) -> Iterator[tuple[str, bytes, list[tuple[int, int]]]]:
    """Each text with its bytes and its maximal removed runs."""
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        runs: list[tuple[int, int]] = []
        for start, stop in sorted((x["start"], x["stop"]) for x in found or ()):
            if runs and start <= runs[-1][1]:
                runs[-1] = (runs[-1][0], max(stop, runs[-1][1]))
            else:
                runs.append((start, stop))
        yield text, (text or "").encode(), runs


def _kept(data: bytes, runs: list[tuple[int, int]]) -> Iterator[bytes]:
    begin = 0
    for start, stop in runs:
        yield data[begin:start]
        begin = stop
    yield data[begin:]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, counts, digests = [], [], [], []
        for _, data, runs in _runs(batch.column(1), batch.column(2)):
            sizes.append(len(data))
            removed.append(sum(stop - start for start, stop in runs))
            counts.append(len(runs))
            digests.append(hashlib.sha256(b"".join(_kept(data, runs))).hexdigest())
        longs = [pa.array(x, pa.int64()) for x in (sizes, removed, counts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *longs, pa.array(digests, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )
