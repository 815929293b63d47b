"""Conversation tries, periodic runs and the language model against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm.conversation_trie import ending_conversations, prefix_trie, turn_sequences
from courtside.llm.language_model import PRIOR, RELIABLE, Model, score_texts
from courtside.llm.periodic_runs import find_runs, periodic_runs
from courtside.sources.scratch import Scratch

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_conversations(seed: int = 5) -> list[tuple]:
    """Invented chat turns: shared beginnings, copies, nulls, repeated and unnumbered rows."""
    rng = random.Random(seed)
    rows = []
    for conv in range(1, 90):
        for turn in range(rng.choice([1, 2, 3, 3, 4, 9])):
            text = rng.choice(["hello", "héllo", "", None, "tell me more"])
            rows.append((conv, turn, rng.choice(["user", "user", None]), text, f"s{conv}"))
    copies = [(conv + 1000, *row[1:]) for row in rows if row[0] < 30 for conv in (row[0], row[0] + 100)]
    return [*rows, *copies, rows[4], (3, None, "system", "be kind", "s"), (None, 1, "user", "lost", "s")]


def brute_trie(rows: list[tuple], silent: set[int]) -> Counter:
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    paths = {conv: () for conv in silent}
    paths |= {conv: tuple((x[3], x[5]) for x in sorted(found)) for conv, found in turns.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    nodes = Counter()
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = min((c for c in convs if paths[c] == node), default=None)
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[x] for x in below)
        nodes[min(convs), len(node), parent, len(convs), children[node], leaves, saved, ends] += 1
    return nodes


@pytest.mark.parametrize("shard_turns", [1, 17, 100_000])
def test_trie_equals_brute_force(spark, shard_turns):
    rows = made_up_conversations()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(4)
    ids = spark.createDataFrame([(5000,), (5001,), (7,)], "conv_id long")
    scratch = Scratch(spark, "conversation-trie")
    sequences = turn_sequences(turns, ids)
    found = scratch.finish(prefix_trie(sequences, scratch, shard_turns))
    assert Counter(map(tuple, found.collect())) == brute_trie(rows, {5000, 5001})
    ends = ending_conversations(sequences).groupBy("ends_conv_id").agg(F.min("conv_id"), F.count("*")).collect()
    assert all(first == least for first, least, _ in ends)
    assert {x[0] for x in ends} == {x.ends_conv_id for x in found.collect()} - {None}


def test_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    scratch = Scratch(spark, "conversation-trie")
    assert scratch.finish(prefix_trie(turn_sequences(turns), scratch)).count() == 0


def brute_runs(words: list, least: int) -> list[tuple]:
    found: dict[tuple, int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least, 2 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda x: (x[0], x[2]))


def test_runs_equal_brute_force():
    rng = random.Random(2)
    for _ in range(400):
        size, least = rng.choice([0, 1, 2, 12, 13, 27, 60, 140]), rng.choice([2, 12])
        words = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(size)]
        if size and rng.random() < 0.5:
            period = rng.randint(1, max(size // 3, 1))
            words = [words[i % period] if i > size // 5 else words[i] for i in range(size)]
        numbers = np.unique(words, return_inverse=True)[1].astype(np.int64)
        assert list(map(tuple, find_runs(numbers, least).tolist())) == brute_runs(words, least)


def test_repeated_phrases_collapse(spark):
    phrase = "one two three four five "
    texts = [phrase * 9 + "end", "a b\tc\x85d " * 3, "no repeats here", "", None, "É " * 5000, "x y " * 5, "x Y x y " * 3]
    docs = spark.createDataFrame([(i % 6, text, "r") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    found = periodic_runs(docs).collect()
    want = Counter()
    for row in docs.collect():
        words = WORDS.findall(row.text or "")
        runs = brute_runs(words, 12)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want[row.doc_id, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert Counter((x.doc_id, x.n_words, tuple(map(tuple, x.runs)), x.collapsed) for x in found) == want
    assert periodic_runs(docs.limit(0)).count() == 0


def tokens(text: str | None) -> list[str]:
    return [*WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]


def katz(texts: list[list[str]]) -> tuple:
    """Word and pair probabilities as functions, straight from their definitions."""
    words = Counter(word for text in texts for word in text)
    pairs = Counter(pair for text in texts for pair in zip(["", *text], text))
    total = sum(words.values())
    spectrum = Counter(min(n, RELIABLE + 1) for n in pairs.values())
    kept = Model(total, len(words), [spectrum[i] for i in range(RELIABLE + 2)]).kept
    word = lambda w: (words[w] + PRIOR) / (total + PRIOR * (len(words) + 1))
    after = defaultdict(dict)
    for (one, other), n in pairs.items():
        after[one][other] = n * kept[min(n, RELIABLE + 1)]

    def pair(one: str, other: str) -> float:
        if one not in after:
            return word(other)
        seen = sum(n for (a, _), n in pairs.items() if a == one)
        seen += math.isclose(sum(after[one].values()), seen)
        if other in after[one]:
            return after[one][other] / seen
        return (1 - sum(after[one].values()) / seen) * word(other) / (1 - sum(map(word, after[one])))

    return words, total, word, pair


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["the", "The", "cat", "dog", "ran", "far", f"w{rng.randrange(40)}"]) for _ in range(rng.randint(1, 60))) for _ in range(70)]
    texts += [None, "", " \t ", "unseen words only", "the the the the", texts[0], "É the\x85cat"]
    rows = [(i % 71, text, i % 5 != 2 if i != 3 else None, 0.5) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score double").repartition(3)
    return rows, score_texts(docs, F.col("learn")).collect()


def test_language_model_equals_definition(scored):
    rows, found = scored
    words, total, word, pair = katz([tokens(text) for _, text, learn, _ in rows if learn])
    want = []
    for doc_id, text, _, _ in rows:
        split = tokens(text)
        base = sum(math.log10(word(w)) for w in split)
        score = sum(math.log10(pair(*x)) for x in zip(["", *split], split))
        want.append((doc_id, len(split), sum(w in words for w in split), total, base, score))
    assert np.allclose(sorted(map(tuple, found)), sorted(want), rtol=1e-9)


def test_pair_probabilities_add_up(scored):
    rows, _ = scored
    words, _, _, pair = katz([tokens(text) for _, text, learn, _ in rows if learn])
    for one in ("", "the", "cat", "w3", "unseen"):
        assert math.isclose(sum(pair(one, other) for other in [*words, "another unseen one"]), 1)


def test_language_model_of_nothing(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert [x.n_known for x in score_texts(docs, F.lit(False)).collect()] == [0, 0]


def test_held_out_text_is_likelier_than_by_words_alone(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    found = score_texts(docs, ~held_out).where(held_out).agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 0.9 * found[1]
