"""The corpus pipeline on small tables with planted cases."""

import random
from collections import defaultdict

import corpus_pipeline
import pytest
from tokenizers import Tokenizer

from reelflow.llm import packing, tokenizing

COMMON = "the a of and to in that was for on with it as by from".split()


def sentences(rng, vocabulary, n):
    """Made-up prose: common words between rarer ones, a full stop every dozen words."""
    words = [rng.choice(COMMON if i % 2 else vocabulary) for i in range(n)]
    return " ".join(w + "." if i % 12 == 11 else w for i, w in enumerate(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(31)
    vocabulary = ["".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "sel"]) for _ in range(3)) for _ in range(200)]
    good = {i: sentences(rng, vocabulary, rng.randrange(80, 200)) for i in range(120)}
    bad = {i: " ".join(w + "$#|" for w in sentences(rng, vocabulary, 90).split()) for i in range(200, 260)}
    item = " ".join(rng.choice(vocabulary) for _ in range(30))
    planted = {300: good[5].upper(), 301: good[5], 302: "too short a text", 303: f"{sentences(rng, vocabulary, 60)} {item} {sentences(rng, vocabulary, 60)}"}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", rng.choice("ab"), len(t)) for i, t in (good | bad | planted).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in [*good, *bad] if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, good, bad


def test_every_stage_drops_what_it_is_for_and_keeps_the_rest(spark, corpus, tmp_path):
    folder, good, bad = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name != "packing":
            assert docs.columns == columns
    scored, ruled, distinct, clean, packed = left
    assert not scored & set(bad) and set(good) <= scored
    assert 302 not in ruled and set(good) | {303} <= ruled
    assert len(distinct & {5, 300, 301}) == 1 and set(good) - {5} <= distinct
    assert clean == distinct - {303} and packed == clean


def test_explicit_targets_hold_while_every_source_lasts(spark, corpus):
    json = tokenizing.read_tokenizer(tokenizing.tokenizer_path("byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    pieces = packing.pack(docs, json, length=64, window=8, targets={"a": 3, "b": 1}).collect()
    tokens = defaultdict(lambda: defaultdict(int))
    for p in pieces:
        tokens[p.window][p.queue] += p.length
    for window in range(10):
        assert tokens[window]["=a"] == 6 * 64 and tokens[window]["=b"] == 2 * 64
    library = Tokenizer.from_str(json)
    assert sum(p.length for p in pieces) == sum(len(library.encode(r.text, add_special_tokens=False).ids) + 1 for r in docs.collect())
