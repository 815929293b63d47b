"""Text operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import byte_bpe, elias_fano, repeated_text, source_mix, token_files
from courtside.llm.license_notices import TEMPLATES, Notices, license_notices
from courtside.llm.near_duplicates import near_duplicates, without_near_duplicates
from courtside.llm.quality import fit_quality, score_quality
from courtside.llm.repeated_text import measure_repeats, without_repeats
from courtside.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity, without_toxic

SCHEMA = "doc_id long, text string, source string, text_hash string, score string"
PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts(seed: int = 3) -> list[str | None]:
    """Invented words only: texts with copies, near copies, shared passages and odd cases."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 9)))
    texts: list[str | None] = [" ".join(word() for _ in range(rng.randint(1, 260))) for _ in range(40)]
    passage = " ".join(word() for _ in range(90))
    texts += [f"{text} {passage} {word()}" for text in texts[:6]]
    for text in texts[6:12]:
        words = text.split()
        words[len(words) // 2] = word()
        texts += [" ".join(words), text, text.upper()]
    return [*texts, None, "", " \n\t ", "one", "one", "É" * 900, "ab " * 700, word() * 9000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "x", None) for i, text in enumerate(made_up_texts())]
    rows += [rows[5], rows[5], (None, rows[8][1], "s1", None, "y"), (3, "a second text with this id", "s1", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def shingles(text: str | None) -> frozenset:
    words = PATTERN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def test_near_duplicates_equal_brute_force(documents):
    rows = documents.collect()
    sets = [shingles(row.text) for row in rows]
    groups = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= 75 * len(one | other):
                old, new = groups[i], groups[j]
                groups = [new if x == old else x for x in groups]
    want = Counter()
    for row, items, group in zip(rows, sets, groups):
        ids = [x.doc_id for x, g in zip(rows, groups) if g == group and x.doc_id is not None]
        component = min(ids, default=None) if items else row.doc_id
        want[row.doc_id, len(items), component, component == row.doc_id] += 1
    found = near_duplicates(documents).select("doc_id", "n_shingles", "component_id", "kept")
    assert Counter(map(tuple, found.collect())) == want


def test_one_row_of_each_group_stays(documents, spark):
    # Invented rows: repeated ones, and groups in which no row has an id.
    text = " ".join(f"word{i}" for i in range(80))
    more = [(None, text, "s0", None, None)] * 3 + [(None, f"{text} end", "s1", None, None)]
    more += [(900, text.upper() + " other" * 90, "s2", None, None)] * 4
    docs = documents.unionByName(spark.createDataFrame(more, SCHEMA))
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    rows, left = docs.collect(), [shingles(row.text) for row in kept.collect()]
    assert left.count(frozenset()) == sum(not shingles(row.text) for row in rows)
    left = [items for items in left if items]
    near = lambda one, other: 100 * len(one & other) >= 75 * len(one | other)
    assert not any(near(one, other) for i, one in enumerate(left) for other in left[:i])
    assert all(any(near(shingles(row.text), items) for items in left) for row in rows if shingles(row.text))


@pytest.mark.parametrize("limit", [1, 2000])
def test_repeated_strings_equal_brute_force(documents, monkeypatch, limit):
    monkeypatch.setattr(repeated_text, "GROUP_LIMIT", limit)
    rows = [(row.doc_id, (row.text or "").encode()) for row in documents.collect()]
    met = Counter(data[i : i + 400] for _, data in rows for i in range(len(data) - 399))
    want = Counter()
    for doc_id, data in rows:
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 399):
            if met[data[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(x for x, cut in zip(data, gone) if not cut)
        runs = int((gone[:-1] & ~np.concatenate(([False], gone[:-1]))[: len(data)]).sum())
        want[doc_id, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, measure_repeats(documents).collect())) == want


def test_cutting_repeats_keeps_rows_and_columns(documents):
    cut = without_repeats(documents)
    assert cut.columns == documents.columns and cut.count() == documents.count()
    sizes = {row.doc_id: row.size for row in cut.select("doc_id", F.length("text").alias("size")).collect()}
    assert sizes[20] == len(made_up_texts()[20]) and sizes[0] == 0


def test_bpe_equals_tiktoken_and_round_trips(documents):
    tiktoken = pytest.importorskip("tiktoken")
    path = vocabulary("byte_bpe_50k.tiktoken")
    bpe = byte_bpe.load(path)
    reference = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={}
    )
    encoded = {(r.doc_id, r.n_tokens, tuple(r.ids)) for r in byte_bpe.encode_documents(documents, path).collect()}
    texts = [(row.doc_id, row.text or "") for row in documents.collect()]
    want = [(doc_id, reference.encode_ordinary(text)) for doc_id, text in texts]
    assert encoded == {(doc_id, len(ids), tuple(ids)) for doc_id, ids in want}
    decoded = {(r.doc_id, r.decoded_sha256) for r in byte_bpe.round_trip(documents, path).collect()}
    assert decoded == {(doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in texts}


@pytest.mark.parametrize("values", [[], [0], [7], [0, 0, 4, 4, 900, 10**7], list(range(0, 9000, 7))])
def test_elias_fano_reads_back_every_offset(values):
    offsets = elias_fano.Offsets(elias_fano.encode(np.array(values, np.int64)))
    assert offsets.all().tolist() == values == [offsets[i] for i in range(len(offsets))]


def test_token_files_follow_the_tokenizer(documents, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    path = vocabulary("word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    found = token_files.token_file_index(documents, path, end_id=2).orderBy("start").collect()
    sizes = Counter((row.doc_id, row.n_tokens) for row in found)
    texts = documents.collect()
    want = [len(tokenizer.encode(row.text or "", add_special_tokens=False).ids) + 1 for row in texts]
    assert sizes == Counter((row.doc_id, size) for row, size in zip(texts, want))
    assert [row.start for row in found] == np.cumsum([0, *(row.n_tokens for row in found)])[:-1].tolist()
    ids = [row.doc_id for row in found if row.doc_id is not None]
    assert ids == sorted(ids) and found[0].doc_id is None


def test_mix_reaches_targets_with_whole_documents(documents):
    size = source_mix.word_count("text")
    mixed = source_mix.mix_sources(documents, size)
    assert mixed.columns == [*documents.columns, "mix"]
    rows = mixed.select("source", "mix.*").collect()
    assert {row.times for row in rows} <= {0, 1, 2}
    totals = Counter()
    for row in rows:
        totals[row.source] += row.size * row.times
    for source, target in {(row.source, row.target) for row in rows}:
        assert target - 60 <= totals[source] <= target + 1e-6
    assert mixed.select("doc_id", "mix.times").exceptAll(
        source_mix.mix_sources(documents.repartition(2), size).select("doc_id", "mix.times")
    ).isEmpty()


def test_mix_takes_equal_rows_apart_and_fills_up_after_long_ones(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "LOT_ROWS", 20)
    same = [(1, "a", 4)] * 900
    # One row of b is nearly as long as all others together; the others alone can reach the target.
    mixed_sizes = [(i, "b", 3 + i % 5) for i in range(1000)] + [(5000, "b", 4000)]
    docs = spark.createDataFrame([*same, *mixed_sizes, (7, None, 0)], "id long, source string, words long")
    for seed in range(3):
        mixed = source_mix.mix_sources(docs, F.col("words"), seed=seed, weights=(1, 2, 1), percent=50)
        rows = mixed.groupBy("source", "mix.target").agg(F.sum(F.expr("mix.times * words")).alias("taken"), F.count("*"))
        for source, target, taken, count in rows.collect():
            assert count == {"a": 900, "b": 1001, None: 1}[source]
            assert target * 0.99 - 4 <= taken <= target + 1e-6


def test_targets_are_clamped_and_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 990), (None, 0)], "source string, size long")
    found = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    # 3000 words wanted: a stops at 20; b and c share 2980 as 1 to 2, c stops at 1980.
    assert found == {"a": 20.0, "b": 1000.0, "c": 1980.0, None: 0.0}


def test_notices_are_found_with_their_place(spark):
    text = "Some words.\nLicensed under the Apache License, Version 2.0\nmore words under the License"
    rows = [(1, text), (2, "released under a tree by the MIT"), (3, None), (4, "released UNDER the mit license!")]
    found = {r.doc_id: r.notices for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(n.license, n.coverage, text[n.start : n.stop]) for n in found[1]] == [
        ("Apache-2.0", 1.0, "Licensed under the Apache License, Version 2.0")
    ]
    assert [n.license for n in found[4]] == ["MIT"] and found[2] == found[3] == []


def test_licences_and_versions_are_told_apart():
    header = (
        "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} Public "
        "License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) "
        "any later version.\n# You should have received a copy of the GNU {} Public License along with this program."
    )
    find = lambda text: [notice["license"] for notice in Notices(TEMPLATES, 0.8).find(text)]
    assert find(header.format("General", "3", "General")) == ["GPL-3.0"]
    assert find(header.format("General", "2", "General")) == ["GPL-2.0"]
    assert find(header.format("Lesser General", "2.1", "Lesser General")) == ["LGPL-2.1"]
    assert find(header.format("Affero General", "3", "Affero General")) == ["AGPL-3.0"]
    assert find("Licensed under CC BY 4.0") == ["CC-BY-4.0"]
    assert find("Licensed under CC BY-NC 4.0.") == ["CC-BY-NC-4.0"]
    assert find("This work is licensed under the GNU General Public License, version 2.") == ["GPL-2.0"]
    short = {
        "Licensed under the Apache License 2.0": "Apache-2.0",
        "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "SPDX-License-Identifier: BSD-3-Clause": "BSD",
        "Photo: CC BY-SA 3.0": "CC-BY-SA-3.0",
        "under the GNU GPL v3.": "GPL-3.0",
        "Released under GNU LGPLv2.1": "LGPL-2.1",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
    }
    assert {text: find(text) for text in short} == {text: [name] for text, name in short.items()}
    mit = (
        "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
        'associated documentation files (the "Software"), to deal\nin the Software without restriction, including'
    )
    assert find(mit) == ["MIT"]
    assert find("The MIT press licensed a book under new terms; version 3 of the GNU manual.") == []
    assert all(name in find(text.replace("*", "")) for name, texts in TEMPLATES.items() for text in texts)


def test_classifiers_hold_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    models = {
        "toxic": score_toxicity(docs, fit_toxicity(docs, labels, learn=~held_out)),
        "quality": score_quality(docs, fit_quality(docs, labels, learn=~held_out)),
    }
    for label, scores in models.items():
        rows = scores.join(labels, "doc_id").where(held_out).select("score", label).collect()
        right = [(row.score >= 0.5) == row[label] for row in rows]
        assert sum(right) / len(right) > 0.97, label
        assert all(0 <= row.score <= 1 for row in rows)


def test_every_dense_toxic_passage_is_found():
    # Invented words stand for toxic and for harmless ones.
    signs = [f"bad{letter}" for letter in "abcdefghijkl"]
    model = ToxicityModel({word: (200, 1) for word in signs} | {"plain": (900, 900)}, (20_000, 20_000))
    plain, dense = ["plain"] * 40, " ".join(signs)
    singly = " ".join(" ".join([word, *plain]) for word in signs)
    found = lambda text: [text.split()[a : b + 1] for a, b, _ in model.passages(text)[0]]
    assert found(singly) == []
    assert found(f"{singly} {dense} {singly}") == [signs]
    assert found(" ".join([dense, *plain, dense, *plain * 9, dense])) == [signs] * 3
    assert found("bada plain " * 500) == []


def test_quality_learns_from_long_texts(spark):
    # Invented words; all good texts are long, and so are half of the bad ones.
    rng = random.Random(8)
    kinds = [[("".join(rng.choices(letters, k=7))) for _ in range(3000)] for letters in ("abcdefg", "nopqrst")]
    text = lambda good, size: " ".join(rng.choices(kinds[not good], k=size))
    rows = [(i, text(i % 2, 4000 if i % 4 else 400), i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(docs, docs.select("doc_id", "quality"), learn=F.col("doc_id") < 60)
    scores = score_quality(docs, model).where("doc_id >= 60").collect()
    assert len(scores) == 20 and all((row.score > 0.5) == row.doc_id % 2 for row in scores)


def test_classifiers_without_labels_or_rows(spark, documents):
    labels = spark.createDataFrame([(1, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    model = fit_toxicity(documents, labels)
    assert without_toxic(documents, model).count() == documents.count()
    assert score_quality(documents, fit_quality(documents, labels)).where("score is null").isEmpty()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    path = vocabulary("byte_bpe_50k.tiktoken")
    assert near_duplicates(empty).isEmpty() and measure_repeats(empty).isEmpty()
    assert byte_bpe.round_trip(empty, path).isEmpty() and license_notices(empty).isEmpty()
    assert source_mix.mix_sources(empty, source_mix.word_count("text")).isEmpty()
    assert token_files.token_file_index(empty, vocabulary("word_bpe_49k.json"), 2).isEmpty()


def test_segments_equal_brute_force_and_take_linear_time():
    rng = random.Random(4)
    model = ToxicityModel({}, (0, 0))
    model.odds = {f"w{letter}": 0.25 + 0.5 * i for i, letter in enumerate("abcdef")}
    for _ in range(200):
        words = [rng.choice([*model.odds, *["plain"] * rng.randint(1, 9)]) for _ in range(rng.randint(1, 40))]
        scores = [model.odds.get(word, -0.5) for word in words]

        def best(first: int, last: int) -> list[tuple[int, int]]:
            """The highest segment, then those of what lies left and right of it."""
            spans = [(sum(scores[a : b + 1]), a - b, -a, b) for a in range(first, last) for b in range(a, last)]
            top = max(((round(s, 9), n, a, b) for s, n, a, b in spans), default=(0,))
            if top[0] <= 0:
                return []
            start, stop = -top[2], top[3]
            return [*best(first, start), (start, stop), *best(stop + 1, last)]

        found, signs = model.segments(words)
        assert [(signs[a], signs[b]) for a, b, _ in found] == best(0, len(words))
    found, _ = model.segments(["wa", "plain", "plain"] * 300_000)
    assert len(found) == 300_000


def test_clashing_columns_do_no_harm(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").limit(300)
    docs = docs.withColumns({name: F.lit("x") for name in ("label", "mix", "times", "score", "toxic")})
    labels = spark.read.parquet(f"{small_root}/labels.parquet")
    assert without_toxic(docs, fit_toxicity(docs, labels)).columns == docs.columns
    assert source_mix.mixed_rows(docs, source_mix.word_count("text")).columns == docs.columns


def test_short_repeated_stretches_stay(spark):
    # Invented words: both passages occur twice, but only one has thirty words.
    long, short = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("passage", 30), ("somewhatlongerword", 12)))
    texts = [f"first {long} then {short} end", f"second {short} and {long} stop", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {x.doc_id: x.text for x in without_repeats(docs, length=120, words=20).collect()}
    assert all(short in kept[i] and "passage9" not in kept[i] for i in (0, 1))
    assert kept[2] is None and kept[3] == ""
    assert without_repeats(docs.limit(0)).count() == 0
