"""Corpus operators against plain Python on small rows."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from reelflow.llm import context_tree, decontamination, hash_tree, licenses, revisits

WORDS = "the of river stone quiet market letter under window seven garden copper signal yellow habit north".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def kt(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


class PlainTree:
    """The context tree, node by node: a node is a context (nearest byte last) and the bits so far."""

    def __init__(self, texts, trains, depth):
        self.depth, self.counts, self.below, self.weights = depth, defaultdict(lambda: [0, 0]), defaultdict(set), {}
        for text, teaches in zip(texts, trains):
            for context, bits, bit in self.choices(text):
                for d in range(depth + 1):
                    node = (context[depth - d:], bits)
                    self.counts[node][bit] += teaches
                    if d < depth:
                        self.below[node].add((context[depth - d - 1:], bits))

    def choices(self, text):
        data = bytes(self.depth) + (text or "").encode().lower() + b"\xff"
        for i in range(self.depth, len(data)):
            bits = f"{data[i]:08b}"
            for j in range(8):
                yield data[i - self.depth:i], bits[:j], int(bits[j])

    def weight(self, node):
        if node not in self.weights:
            own = kt(*self.counts[node])
            if len(node[0]) < self.depth:
                below = sum(self.weight(x) for x in self.below[node])
                high = max(own, below)
                own = high + math.log(math.exp(own - high) + math.exp(below - high)) - math.log(2)
            self.weights[node] = own
        return self.weights[node]

    def score(self, text):
        total = 0.0
        for context, bits, bit in self.choices(text):
            prediction = None
            for d in range(self.depth, -1, -1):
                node = (context[self.depth - d:], bits)
                zeros, ones = self.counts[node]
                estimate = (ones + 0.5) / (zeros + ones + 1)
                if prediction is None or not known:
                    prediction = estimate
                else:
                    own = math.exp(kt(zeros, ones) - math.log(2) - self.weight(node))
                    prediction = own * estimate + (1 - own) * prediction
                known = zeros + ones > 0
            total += math.log10(prediction if bit else 1 - prediction)
        return total


@pytest.mark.parametrize("sizes", [{}, {"bucket_bytes": 700, "slices": 2, "group_strings": 300}])
def test_context_tree_scores_equal_a_plain_tree(spark, sizes):
    rng = random.Random(8)
    texts = [prose(rng, rng.randrange(1, 40)) for _ in range(24)] + [None, "", "The THE the", "é ² zebra", "\n\n"]
    trains = [i % 4 != 0 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate(zip(texts, trains))], "doc_id long, text string, trains boolean")
    found = {r.doc_id: r for r in context_tree.score_texts(docs, **sizes).collect()}
    tree = PlainTree(texts, trains, context_tree.DEPTH)
    words = [[*(t or "").encode().lower().split(), b""] for t in texts]
    known = Counter(w for tokens, x in zip(words, trains) if x for w in tokens)
    n = sum(known.values())
    for i, tokens in enumerate(words):
        assert found[i].score == pytest.approx(tree.score(texts[i]), rel=1e-9)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(tokens), sum(w in known for w in tokens), n)
        base = sum(math.log10((known[w] + 0.1) / (n + 0.1 * (len(known) + 1))) for w in tokens)
        assert found[i].base_score == pytest.approx(base, rel=1e-9)


def test_items_with_the_most_edits_allowed_are_found(spark):
    rng = random.Random(21)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(600)]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(15, 60)))) for i in range(200)]
    hidden = []
    for i, text in items:
        words = text.split()
        for at in sorted(rng.sample(range(len(words)), len(words) // 5), reverse=True):
            words[at:at + 1] = rng.choice([[], ["new"], [words[at], "new"]])
        hidden.append((i, f"{prose(rng, 40)} {' '.join(words)} {prose(rng, 40)}"))
    found = decontamination.find_items(spark.createDataFrame(hidden, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id and r.similarity >= 0.8 for r in found)
    assert len({r.item_id for r in found}) >= 0.9 * len(items)


def test_license_places_equal_a_plain_count(spark):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    pieces = [*phrases, "Under the MIT License", "cc-by-nc", "Apache License, Version 2", "apache license version 20", "cc by", "nc", "word",
              "\n", "é", "mit", "license version 2", "under the", "cc by nc by nc"]
    rng = random.Random(13)
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choice(pieces) for _ in range(rng.randrange(12))) for _ in range(200)] + [None, "", "..."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in licenses.find_licenses(docs).collect():
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_sizes_checksums_and_slots_of_shards(spark):
    rng = random.Random(17)
    texts = [prose(rng, rng.randrange(30)) + rng.choice(["", "é", "\U0001f600"]) for _ in range(300)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    tree = hash_tree.even_tree(16)
    slots = defaultdict(list)
    for r in hash_tree.place_documents(docs, tree, tree).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


@pytest.mark.parametrize("span_days", [1, 30])
def test_revisits_equal_a_search_through_all_captures(spark, span_days):
    # Made-up captures: few addresses, times and tags, so that ties and repeated rows occur.
    rng = random.Random(19)
    rows = [(i, f"http://{rng.choice('abc')}.example/", datetime(2024, 1, 1) + timedelta(hours=12 * rng.randrange(150)),
             rng.choice([200, 304, 304, 404]), {"etag": rng.choice("12")}) for i in range(400)]
    captures = spark.createDataFrame([*rows, *rows[:20]], "record_id long, url string, captured_at timestamp, status int, headers map<string,string>") \
        .selectExpr("*", "'x' AS span", "'y' AS address")
    want = []
    for i, url, at, status, headers in [*rows, *rows[:20]]:
        if status == 304:
            full = max(((r[2], r[0], r[4]) for r in rows if r[1] == url and r[3] == 200 and r[2] < at), key=lambda r: r[:2], default=None)
            agree = full is not None and full[2] == headers
            want.append((i, "resolved" if agree else "changed" if full else "no_response", full[1] if agree else -1))
    found = [(r.record_id, r.outcome, -1 if r.content_id is None else r.content_id)
             for r in revisits.resolve_revisits(captures, span_days).collect()]
    assert sorted(found) == sorted(want)
    assert revisits.resolve_revisits(captures.limit(0), span_days).count() == 0
