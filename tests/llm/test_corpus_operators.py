"""The corpus operators against brute-force versions, on rows made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from reelflow.llm import (context_tree, decontamination, hash_tree, license_signatures, licenses, packing, preference,
                          quality_rules, revisits, simhash, token_counts, tokenizing)
from reelflow.llm.components import connected_components

WORDS = "the of river stone quiet market letter under window seven garden copper signal yellow habit north".split()
SCHEMA = "doc_id long, text string, source string, n long, shard string, queue string"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "ing", "s", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(1, 300)) for _ in range(40)]
    odd = [None, "", " ", "\n\n", "a  b", "<|endoftext|> x", "word", texts[0], texts[0], prose(rng, 20_000), "é ² \x1c z", "!!! !!!"]
    rows = [(i, t, rng.choice(["a", "a", "a", "b", None])) for i, t in enumerate(texts + odd)]
    rows += [rows[1], rows[1], (None, texts[2], "c"), (None, None, None), (2**60 + 1, texts[3], "b")]
    return [(*r, 7, "x", "y") for r in rows]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizing.read_tokenizer(tokenizing.tokenizer_path("byte_bpe_50k.json"))


def ordered(found):
    return sorted(map(tuple, found), key=repr)


def test_token_counts_equal_the_tokenizer(docs, rows, empty, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    expected = [(r[0], len((r[1] or "").encode()), n := len(library.encode(r[1] or "", add_special_tokens=False).ids), n > 512) for r in rows]
    assert ordered(token_counts.count_tokens(docs, tokenizer).collect()) == ordered(expected)
    assert token_counts.count_tokens(empty, tokenizer).count() == 0


def test_word_lists_and_long_runs_of_blanks_are_encoded_like_the_tokenizer(tokenizer):
    library, encoder = Tokenizer.from_str(tokenizer), tokenizing.TextEncoder(tokenizer)
    lines = "\n".join(f"word{i % 977}" for i in range(100_000))
    for text in (lines, f"a {lines}", "a b" + "\n" * 1_000_000 + "c", "x y" + "\t" * 20_000, "a\nb\n\nc\n d.\ne,\nf\x1c\ng"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == tokenizing.packed(ids)


def test_tasks_without_words_are_counted(spark, tokenizer):
    few = spark.createDataFrame([(1, "one two"), (2, "three"), (3, None)], "doc_id long, text string").repartition(8)
    assert ordered(token_counts.count_tokens(few, tokenizer).select("doc_id", "n_tokens").collect()) == [(1, 2), (2, 1), (3, 0)]


def test_packed_pieces_hold_every_token_once(docs, rows, empty, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    pieces = packing.pack(docs, tokenizer, length=64, window=8).collect()
    streams = {}
    for r in rows:
        streams.setdefault(r[0], np.array([*library.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4"))
    for p in pieces:
        if p.doc_id is not None:
            assert zlib.crc32(streams[p.doc_id][p.start:p.start + p.length].tobytes()) == p.ids_crc32
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    filled = []
    for number, parts in sorted(sequences.items()):
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        filled.append(at)
    assert list(sequences) and sorted(sequences) == list(range(len(sequences)))
    assert set(filled[:-1]) == {64} and sum(filled) == sum(
        len(library.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows)
    assert packing.pack(empty, tokenizer).count() == 0


def test_every_window_keeps_the_mix():
    mixture = packing.Mixture({"a": 600_000, "b": 300_000, "c": 100_000}, length=100, window=10)
    blocks = [(q, b) for q in range(3) for b in range(mixture.full[q])]
    at, _ = mixture.place(np.array([q for q, _ in blocks]), np.array([b * 100 for _, b in blocks]))
    order = [blocks[i][0] for i in np.argsort(at)]
    assert sorted(at) == list(range(0, 1_000_000, 100))
    for i in range(0, len(order), 10):
        assert Counter(order[i:i + 10]) == {0: 6, 1: 3, 2: 1}


def repeated_words(words):
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    return len({i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)})


def test_quality_measures_equal_brute_force(docs, rows, empty):
    extra = docs.unionByName(docs.limit(5).withColumn("text", F.concat_ws("\n", "text", "text", F.lit("#$ one"), F.lit("#$ one"))))
    for r in quality_rules.judge(extra.select("doc_id", "text", F.col("text").alias("n_words"))).join(
            extra.select("doc_id", "text").distinct(), "doc_id").where("doc_id > 4").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        if r.n_words == len(words):
            lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
            assert (r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
                sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), repeated_words(words))
            assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words))
    assert quality_rules.judge(empty).count() == 0
    rules = quality_rules.PROSE_RULES
    assert ordered(quality_rules.keep_prose(docs, rules).collect()) == ordered(quality_rules.keep_prose(docs, rules[::-1]).collect())


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    prints = {r[1]: reference_fingerprint(r[1]) for r in rows}
    values = sorted(set(prints.values()))
    root = smallest_reachable(values, [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 3])
    name = {}
    for r in rows:
        if r[0] is not None:
            key = root[prints[r[1]]]
            name[key] = min(name.get(key, r[0]), r[0])
    found = simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
    expected = [(r[0], np.uint64(prints[r[1]]).astype(np.int64).item(), name.get(root[prints[r[1]]])) for r in rows]
    assert ordered(found) == ordered(expected)
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({root[prints[r[1]]] for r in rows})
    assert simhash.near_duplicates(empty).count() == simhash.keep_one_each(empty).count() == 0


def test_groups_of_null_ids_keep_one_row_each(spark):
    text = prose(random.Random(6), 400)
    near = next(t for i in range(400) if 0 < (simhash.simhash(t := " ".join([*text.split()[:i], "new", *text.split()[i:]]))
                                              ^ simhash.simhash(text)).bit_count() <= 3)
    docs = spark.createDataFrame([(None, text), (None, near), (None, ""), (0, "quiet river")], "doc_id long, text string")
    kept = {r.text for r in simhash.keep_one_each(docs).collect()}
    assert len(kept) == 3 and {"", "quiet river"} < kept


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_trie_join_finds_every_group_across_subtrees(spark, max_bits):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)}
    for v in list(values)[:60]:
        for _ in range(6):
            v ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5)))
            values.add(v)
    # Two of four differing bits stand at the top of each half.
    values |= {rng.getrandbits(64) for _ in range(20)}
    values |= {v ^ (5 << 61 | 5 << 29) for v in list(values)[:40]}
    signed = [np.uint64(v).astype(np.int64).item() for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits, subtree=16)
    pairs = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits]
    root = smallest_reachable(signed, pairs)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in signed} == root


def test_near_copies_of_one_text_are_cut_into_small_subtrees(spark):
    rng = random.Random(9)
    text, places = rng.getrandbits(64), rng.sample(range(64), 14)
    values = {rng.getrandbits(64) for _ in range(200)} | {text ^ sum(1 << b for b in rng.sample(places, rng.randrange(9))) for _ in range(400)}
    signed = [np.uint64(v).astype(np.int64).item() for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    starts, _ = simhash.subtrees(frame.select(F.lit(0).alias("half"), F.col("fingerprint").alias("value")), len(values), 16)
    held = np.searchsorted(starts[0], np.array(sorted(values), np.uint64), "right")
    assert np.bincount(held).max() <= 16 * simhash.HEAVY
    root = smallest_reachable(signed, [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3])
    found = {r.node: r.root for r in connected_components(simhash.near_links(frame, subtree=16)).collect()}
    assert {v: found.get(v, v) for v in signed} == root


def test_benchmark_items_are_found_with_edits(spark, docs, empty):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(15, 50)))) for i in range(60)]
    hidden = []
    for i, text in items:
        words = text.split()
        for _ in range(len(words) // 10):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice([[], ["new"], [words[at], "new"]])
        hidden.append((1000 + i, f"{prose(rng, 30)} {' '.join(words)} {prose(rng, 30)}"))
    texts = spark.createDataFrame(hidden, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    benchmark = spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string")
    found = decontamination.find_items(texts, benchmark).collect()
    assert all(r.doc_id == 1000 + r.item_id and r.similarity >= 0.8 for r in found)
    assert len(found) >= 0.9 * len(items)
    clean = decontamination.without_items(docs, benchmark)
    assert clean.count() == docs.count() and decontamination.find_items(empty, benchmark).count() == 0


def sequence_probability(counts, depth, choices):
    """Log of the context-tree probability of one node, by its definition."""
    zeros, ones = (sum(c[i] for k, c in counts.items()) for i in (0, 1))
    own = math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
    if not depth:
        return own
    below = 0.0
    for last in {k[-1] for k in counts}:
        below += sequence_probability({k[:-1]: c for k, c in counts.items() if k[-1] == last}, depth - 1, choices)
    return np.logaddexp(own, below) - math.log(2)


def test_tree_weights_follow_their_definition():
    rng = np.random.default_rng(2)
    keys = np.unique(np.array([(a << 24) | (b << 16) | (c << 8) | x for a, b, c, x in rng.integers(97, 100, (60, 4))], np.uint64))
    counts = rng.integers(0, 9, len(keys))
    codes, _, _, level, *_ = context_tree.subtree(keys, counts, 3, 0)
    first = {}
    for key, n in zip(keys.tolist(), counts.tolist()):
        context = (key >> 24 & 255, key >> 16 & 255, key >> 8 & 255)
        zeros, ones = first.get(context, (0, 0))
        one = key >> 7 & 1
        first[context] = (zeros + n * (1 - one), ones + n * one)
    assert level.log_weighted[codes == 1][0] == pytest.approx(sequence_probability(first, 3, None))


def test_scores_are_probabilities_and_beat_word_counts(spark, docs, empty):
    scored = context_tree.score_texts(docs.withColumn("trains", F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))), bucket_bytes=60_000)
    out = scored.collect()
    assert len(out) == docs.count() and all(r.score < 0 for r in out)
    held = [r for r in out if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < 40]
    assert sum(r.bits_per_byte for r in held) / len(held) < 4
    assert context_tree.score_texts(empty.withColumn("trains", F.lit(True))).count() == 0


def test_quality_scores_tell_symbols_from_prose(spark, empty):
    rng = random.Random(4)
    rows = [(i, prose(rng, 60) if i % 3 else " ".join(w + "###" for w in prose(rng, 60).split()), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = preference.fit_quality(docs.drop("quality"), docs.where("doc_id % 4 <> 2").select("doc_id", "quality"))
    right = preference.score_documents(docs, model).join(docs, "doc_id").where("predicted = quality and score between 0 and 1").count()
    assert right >= 230
    nothing = preference.fit_quality(empty, docs.select("doc_id", "quality"))
    assert preference.score_documents(docs, nothing).where("predicted = 1").count() == 240


def test_quality_scores_tell_texts_apart_by_their_words_alone(spark):
    # Made-up words of one length, so that no count of letters, words or symbols differs.
    rng = random.Random(12)
    letters = "abcdefghijklmnop"
    vocabulary = ["".join(rng.choice(letters) for _ in range(5)) for _ in range(120)]
    texts = [(i, " ".join(rng.choice(vocabulary[60 * (i % 2):][:60]) for _ in range(60))) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    scored = preference.score_documents(docs, preference.fit_quality(docs, labels)).collect()
    assert sum(r.predicted != r.doc_id % 2 for r in scored if r.doc_id >= 400) <= 6


def test_quality_filter_keeps_columns_and_scores_odd_texts(spark):
    odd = [(1, None), (2, ""), (3, "word " * 200_000), (3, "word " * 200_000), (None, "one two three")]
    docs = spark.createDataFrame([(*r, 9) for r in odd], "doc_id long, text string, score int")
    model = preference.QualityModel([1.0] * (preference.STYLE + preference.WORD_BUCKETS), 1.0)
    scored = preference.score_documents(docs, model).collect()
    assert len(scored) == 5 and all(0 <= r.score <= 1 for r in scored)
    kept = preference.keep_good(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted for r in scored)


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda d: datetime(2024, 1, 1 + d)
    head = lambda tag, **more: {"etag": tag, **more}
    rows = [(1, "http://www.a.example/x/", day(0), 200, head('"1"', vary="old", server="s")), (2, "https://a.example/x?utm_source=f", day(3), 200, head('"2"')),
            (3, "https://A.example/x#top", day(2), 304, head('W/"1"', vary="new", server="t")), (4, "http://a.example/x", day(4), 304, head('"1"')),
            (5, "http://a.example/x", day(0), 304, head('"1"')), (6, None, day(5), 304, None), (7, "http://b.example", None, 304, None)]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    for span in (1, 30):
        found = {r.record_id: r for r in revisits.resolve_revisits(captures, span).collect()}
        assert {k: (r.outcome, r.content_id) for k, r in found.items()} == {
            3: ("resolved", 1), 4: ("changed", None), 5: ("no_response", None), 6: ("no_response", None), 7: ("no_response", None)}
        assert found[3].headers == {"etag": 'W/"1"', "vary": "new", "server": "s"}


def test_shards_grow_into_the_new_one_only(docs, empty):
    tree = hash_tree.even_tree(16)
    placed = hash_tree.place_documents(docs, tree, tree | {"new": {"rack": {16: 1.0}}})
    rows = placed.collect()
    assert len(rows) == docs.count() and all(r.grown_shard in (r.shard, 16) for r in rows)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert hash_tree.place_documents(empty, tree, tree).count() == 0


def test_weights_set_the_share_of_a_shard(spark):
    tree = {"r": {"k": {0: 1.0, 1: 3.0}}, "s": {"k": {2: 4.0, 3: 0.0}}}
    n = dict(spark.range(20_000).groupBy(hash_tree.shard_of(F.col("id"), tree)).count().collect())
    assert 3 not in n and n[0] == pytest.approx(2_500, rel=0.1) and n[1] == pytest.approx(7_500, rel=0.1)


def test_licenses_and_overlaps(spark, docs, empty):
    texts = ["Released under the MIT License.", "GNU Lesser General Public License version 3 applies", "mit der Zeit",
             "CC BY-NC 4.0 and under the mit license", None, "see the Apache License, Version 2.0"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(frame).collect()}
    assert [found[i].labels for i in range(6)] == ["mit", "lgpl-3", "", "cc-by-nc,mit", "", "apache-2"]
    assert [(found[i].n_base, found[i].first_word, found[i].last_word) for i in (0, 2, 3, 5)] == [(1, 1, 1), (0, None, None), (2, 0, 6), (1, 2, 2)]
    assert found[2].score == 0 and found[0].score == 1 and len(licenses.signature_rules()) > 200
    assert licenses.find_licenses(docs).count() == docs.count() and licenses.find_licenses(empty).count() == 0


#: Notices as projects print them, and the labels they must get.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    'license = "MIT OR Apache-2.0"': "apache-2,mit",
    "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2,mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Redistribution and use in source and binary forms are permitted. Neither the name of the author nor the names of its contributors "
    "may be used to endorse or promote products derived from this software without permission.": "bsd-3-clause",
    "SPDX-License-Identifier: BSD-2-Clause": "bsd-2-clause",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
    "This code is licensed under the GPL.": "gpl",
    "See the General Public License for more details.": "gpl",
    "GPLv2": "gpl-2",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
    "Foundation, either version 3 of the License, or (at your option) any later version.": "gpl-3",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
    "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "lgpl-2.1",
    "SPDX-License-Identifier: AGPL-3.0-only": "agpl-3",
    "GNU Affero General Public License as published by the Free Software Foundation, either version 3": "agpl-3",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
    "SPDX-License-Identifier: EPL-2.0": "epl-2",
    "made available under the terms of the Eclipse Public License v1.0": "epl-1",
    "SPDX-License-Identifier: BSL-1.0": "boost-1",
    "Licensed under the Apache License, Version 2.0 (the License)": "apache-2",
    "3. The origin of this software must not be misrepresented": "zlib",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa",
    "http://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa",
    "under the terms of the GNU Free Documentation License, Version 1.3": "gfdl",
    "in der Zeit mit Python 2.0, Apache, curl und PostgreSQL": "",
}


def plain_form(pattern):
    """A text that a signature matches: first choices, nothing optional."""
    pattern = re.sub(r"\(\?<=.*? or \)|\(\?!.*\)|#", "", pattern).replace("[^ ]+ ", "").replace("[sc]", "s")
    while (shorter := re.sub(r"\(\?:([^()|]*)(?:\|[^()]*)?\)(\?|\{0,\d+\}\??)?", lambda m: "" if m[2] else m[1], pattern)) != pattern:
        pattern = shorter
    return re.sub(r"\[(.)[^]]*\]", r"\1", re.sub(r".\?", "", pattern))


def test_every_license_is_found_by_its_notice(spark):
    frame = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.find_licenses(frame).collect()}
    assert dict(zip(NOTICES, (found[i] for i in range(len(NOTICES))))) == NOTICES


def test_every_signature_is_found_under_its_own_label(spark):
    signatures = [s for table in (license_signatures.NAMES, license_signatures.ABBREVIATIONS, license_signatures.ADDRESSES,
                                  license_signatures.SENTENCES) for s in table if "(?<=" not in s[2]]
    signatures += [(label, word, f"licensed under the {pattern}") for label, word, pattern in license_signatures.WORDS]
    assert len(signatures) > 200
    texts = [plain_form(pattern) for _, _, pattern in signatures]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.find_licenses(frame).collect()}
    for i, (label, _, _) in enumerate(signatures):
        always = {name for phrase, name in licenses.BASE_PHRASES.items() if phrase in texts[i]}
        assert found[i] == ",".join(sorted({label} | always)), texts[i]
