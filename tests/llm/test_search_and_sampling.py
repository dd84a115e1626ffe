"""Vector search, importance resampling and gap filling against brute force, on rows made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.llm import importance, neighbour_graph, piece_table

WORDS = "the of river Stone quiet market letter under window seven garden copper signal Yellow habit north".split()


def ordered(found):
    return sorted(map(tuple, found), key=repr)


# Vector search

def true_neighbours(rows, k=10):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], float)
    for i, vector in rows:
        if i % 100 == 0:
            distances = np.sqrt(((vectors - np.array(vector, float)) ** 2).sum(1))
            order = [j for j in np.lexsort((ids, distances)) if ids[j] != i][:k]
            yield from ((i, rank, int(ids[j]), distances[j]) for rank, j in enumerate(order, 1))


def found_neighbours(spark, rows, schema="vec_id long, embedding array<float>, node int", **kwargs):
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], schema)
    return neighbour_graph.nearest_vectors(vectors, F.col("vec_id") % 100 == 0, **kwargs).collect()


def test_small_tables_are_searched_exactly_with_copies_and_unusable_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).astype("float32").tolist()) for i in range(250)]
    rows += [(1000 + i, rows[0][1]) for i in range(30)]
    rows += [(2000 + i, [float(i)] + [0.0] * 7) for i in range(-3, 4) if i]
    unusable = [(3000, None), (3100, [0.0] * 8), (3200, [1.0] * 7 + [None]), (3300, [math.nan] * 8), (3400, [math.inf] * 8),
                (None, rows[3][1]), (3500, [1.0, 2.0]), (3600, [])]
    got = found_neighbours(spark, rows + unusable + rows[:5])
    expected = list(true_neighbours(rows))
    assert ordered(r[:3] for r in got) == ordered(r[:3] for r in expected)
    assert np.allclose([r[3] for r in ordered(got)], [r[3] for r in ordered(expected)])


def test_few_or_no_vectors(spark):
    assert found_neighbours(spark, []) == []
    assert found_neighbours(spark, [(100, [1.0, 2.0])]) == []
    pair = [(100, [1.0, 2.0]), (7, [1.0, 2.0])]
    assert [tuple(r) for r in found_neighbours(spark, pair)] == [(100, 1, 7, 0.0)]


def test_nine_in_ten_neighbours_are_found_among_many(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 32))
    rows = [(i, (centres[i % 20] + rng.normal(size=32)).tolist()) for i in range(6000)]
    schema = "vec_id long, embedding array<double>, node int"
    got = {r[:3:2] for r in map(tuple, found_neighbours(spark, rows, schema, in_view=64))}
    expected = {r[:3:2] for r in true_neighbours(rows)}
    assert len(got) == len(expected) and len(got & expected) >= 0.9 * len(expected)


# Importance resampling

def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(f.encode()) % 10000 for f in [*words, *map(" ".join, zip(words, words[1:]))]], len(words)


def expected_draw(rows, target):
    source, wanted = Counter(), Counter()
    for _, text in rows:
        source.update(features(text)[0])
    for text in target:
        wanted.update(features(text)[0])
    total, t_total, scored = sum(source.values()), sum(wanted.values()), []
    for doc_id, text in rows:
        found, n_words = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (total + 10000) / ((source[b] + 1) * (t_total + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append([doc_id, len(found), weight, score, n_words])
    eligible = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = {id(r): n for n, r in enumerate(eligible[:25 * len(eligible) // 100], 1)}
    return [(*r[:4], ranks.get(id(r))) for r in scored]


def test_draw_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    lines = [" ".join(rng.choice(WORDS, rng.integers(1, 12))) + rng.choice(["", ".", " é", "_9"]) for _ in range(60)]
    rows = [(i, "\n".join(rng.choice(lines, rng.integers(1, 9)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "\n \n--\n"), (203, "a\nb\n\n c"), (204, "x " * 50_000), (205, "word\n" * 30_000),
             (None, rows[0][1]), rows[1], rows[1]]
    target = [lines[0], lines[1] + "\n" + lines[2], None]
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "doc_id long, text string, n int, key string").repartition(6)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    assert ordered(importance.resample(docs, wanted).collect()) == ordered(expected_draw(rows, target))


def test_draw_without_documents_or_target(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert importance.resample(none, some).count() == 0
    assert [tuple(r) for r in importance.resample(some, none).collect()] == expected_draw([(1, "one two")], [])


# Gap filling

def expected_output(doc_id, text, seed=1):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h4 % 100 < 20:
        return "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_gaps_equal_slices_of_the_text(spark):
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(list("ab é😀\n<PSM>"), rng.integers(1, 40))) for _ in range(300)]
    texts += [None, "", "x", "a <S> b", "<P", "P>", "é" * 100_000, texts[0]]
    rows = [*enumerate(texts), (None, "some text"), (3, texts[3])]
    docs = spark.createDataFrame([(*r, "f") for r in rows], "doc_id long, text string, form string").repartition(5)
    got = piece_table.fill_in_middle(docs, with_text=True).collect()
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    expected = [(i, len(t or ""), *(e := expected_output(i, t))[:3], sha(e[3]), sha(t), e[3]) for i, t in rows]
    assert ordered(got) == ordered(expected)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert piece_table.fill_in_middle(docs.limit(0)).count() == 0


def test_pieces_are_cut_where_they_lie_and_restored():
    table = piece_table.PieceTable(memoryview(b"one two three"))
    cut = table.cut(4, 8)
    assert [bytes(p) for p in cut.stream()] == [b"one ", b"two ", b"three"]
    assert [bytes(p) for p in cut.cut(2, 6, 13).stream()] == [b"on", b"e ", b"tw", b"o ", b"three", b""]
    for form, order in piece_table.ORDERS.items():
        output = b"".join(cut.arranged(order).stream())
        assert b"".join(piece_table.restore(memoryview(output), form).stream()) == b"one two three"
