"""Code length of texts under a context-tree weighting model of the corpus.

Each byte is coded as eight binary choices. For every context of zero to
``depth`` preceding bytes, a Krichevsky-Trofimov estimate predicts the choice
from the training counts after that context, and the estimates of all depths
are mixed by how well they have coded the training texts.

The model grows with the corpus and is never sent whole. The documents are
dealt into buckets; a bucket gathers the byte strings and words that occur in
it, with their training counts. Slices of these, by hash, add up the counts of
all buckets, and each bucket gets back the values of its own strings only.
Beyond ``SLICES`` buckets, each slice is worked on in blocks of that many.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelflow.llm.corpus import held_out, read_corpus, written

#: Bytes before a byte that may tell it.
DEPTH = 5

#: Text bytes in a bucket, and those that a task turns into strings at a time.
BUCKET_BYTES = 32_000_000
CHUNK_BYTES = 4_000_000

#: Slices at most, and so pieces that a bucket is cut into.
SLICES = 1024

#: Contexts are divided among tasks by their last bytes, about so many strings to a group.
SHARED_BYTES = 3
GROUP_STRINGS = 250_000

END = b"\xff"  # ends a text; never part of UTF-8


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at ``x`` + 7, stepped back to ``x``."""
    z = x + 7
    series = (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - np.log(x * (x + 1) * (x + 2)) - np.log((x + 3) * (x + 4) * (x + 5) * (x + 6))


def kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many choices."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class Level:
    """All nodes of one depth: a context and the choices made so far within the next byte."""

    def __init__(self, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.seen = zeros + ones > 0
        self.estimate = (ones + 0.5) / (zeros + ones + 1.0)
        own = kt_log(zeros, ones)
        self.log_weighted = own if below is None else np.logaddexp(own, below) - math.log(2)
        #: Share of the node's own estimate in the mixture with what stands below it.
        self.own = np.exp(own - math.log(2) - self.log_weighted) if below is not None else np.ones(len(own))

    def mix(self, node: np.ndarray, below: np.ndarray, below_seen: np.ndarray) -> np.ndarray:
        """Prediction at ``node``; a context below that was never seen says nothing."""
        own = np.where(below_seen, self.own[node], 1.0)
        return own * self.estimate[node] + (1 - own) * below


def parents(codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct nodes of ``depth`` above nodes one deeper, and the place of each node's parent."""
    return np.unique(codes & np.uint64((1 << 8 * (depth + 1)) - 1), return_inverse=True)


def subtree(keys: np.ndarray, counts: np.ndarray, depth: int, top: int):
    """Weights of all nodes from ``depth`` up to ``top`` for byte strings (context, next byte) with counts.

    Returns the top nodes, their counts and level, and for each string and
    choice the node at the top, the prediction there and whether it was seen.
    """
    byte = keys & np.uint64(255)
    step = np.arange(8, dtype=np.uint64)
    node = (np.uint64(1) << step) | (byte[:, None] >> (np.uint64(8) - step))
    one = ((byte[:, None] >> (np.uint64(7) - step)) & np.uint64(1)).astype(bool).ravel()
    codes, at = np.unique(((keys & ~np.uint64(255))[:, None] | node).ravel(), return_inverse=True)
    n = np.repeat(counts.astype(float), 8)
    ones = np.bincount(at, n * one, len(codes))
    zeros = np.bincount(at, n, len(codes)) - ones
    level = Level(zeros, ones, None)
    prediction, seen = level.estimate[at], level.seen[at]
    for d in range(depth - 1, top - 1, -1):
        codes, up = parents(codes, d)
        zeros, ones = (np.bincount(up, x, len(codes)) for x in (zeros, ones))
        level = Level(zeros, ones, np.bincount(up, level.log_weighted, len(codes)))
        at = up[at]
        prediction, seen = level.mix(at, prediction, seen), level.seen[at]
    return codes, zeros, ones, level, at, prediction, seen, one


def top_mixture(codes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, log_weighted: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nodes just above those of depth ``SHARED_BYTES``, in order, each with its prediction
    as ``a`` + ``b`` times the one below, and ``c`` where nothing is known below."""
    levels, places = [], []
    for d in range(SHARED_BYTES - 1, -1, -1):
        codes, up = parents(codes, d)
        zeros, ones = (np.bincount(up, x, len(codes)) for x in (zeros, ones))
        levels.append(Level(zeros, ones, np.bincount(up, log_weighted, len(codes))))
        log_weighted = levels[-1].log_weighted
        places.append((codes, up))

    def through(below: float, known: bool) -> np.ndarray:
        at = np.arange(len(places[0][0]))
        prediction, seen = np.full(len(at), below), np.full(len(at), known)
        for level, (_, up) in zip(levels, [(None, at), *places[1:]]):
            at = up[at]
            prediction, seen = level.mix(at, prediction, seen), level.seen[at]
        return prediction

    a = through(0.0, True)
    return places[0][0], a, through(1.0, True) - a, through(0.0, False)


def byte_strings(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts and their ends with the ``depth`` bytes before it, and where each text begins."""
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    data = np.frombuffer(b"".join(x for t in texts for x in (bytes(depth), t, END)), np.uint8)
    begin = np.cumsum(sizes + depth) - sizes - depth
    keys = np.zeros(len(data) - depth, np.uint64)
    for i in range(depth + 1):
        keys = (keys << np.uint64(8)) | data[i:len(data) - depth + i]
    inside = np.ones(len(keys), bool)
    for i in range(depth):
        inside[begin[1:] - 1 - i] = False
    return keys[inside], np.cumsum(sizes) - sizes


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their added counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``CHUNK_BYTES`` each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= CHUNK_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(slices)


def as_bytes(texts: pd.Series) -> list[bytes]:
    """Texts as UTF-8 with A-Z in lower case."""
    return [t.encode("utf-8", "surrogatepass").lower() for t in texts]


def word_key(word: bytes) -> int:
    """Key of a word; that of the empty word stands for the end of a text."""
    return xxh64_intdigest(word)


def score_texts(docs: DataFrame, trains: str = "trains", depth: int = DEPTH, bucket_bytes: int = BUCKET_BYTES,
                slices: int = SLICES, group_strings: int = GROUP_STRINGS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text and the boolean column ``trains``) with its score.

    The model learns from rows where ``trains`` is true and scores all of them:
    ``score`` is the log10 probability of the text, A-Z in lower case, and its
    end; ``bits_per_byte`` is its code length. ``base_score`` is that of a
    word-frequency model with a tenth of a count added to each word, n_tokens the
    number of words and the end, n_known those seen in training, train_tokens all
    training tokens. A null text is an empty one; repeated rows teach and are
    scored as often as they occur; further columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text) + 1)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    slices = min(buckets, slices)
    blocks = -(-buckets // slices)
    dealt = docs.select("doc_id", text.alias("text"), F.coalesce(F.col(trains), F.lit(False)).alias("trains"),
                        F.pmod(F.xxhash64("doc_id", "text", F.lit(3)), F.lit(buckets)).cast("int").alias("bucket"))

    def gather(frame: pd.DataFrame) -> pd.DataFrame:
        """The strings and words of a bucket by slice, with their counts in its training texts."""
        texts, teaches = as_bytes(frame["text"]), frame["trains"].to_numpy(bool)
        keys, counts, words = [], [], Counter({b"": int(teaches.sum())})
        for low, high in chunks(texts):
            for teaching in (True, False):
                some = [t for t, x in zip(texts[low:high], teaches[low:high]) if x == teaching]
                if some:
                    found, n = np.unique(byte_strings(some, depth)[0], return_counts=True)
                    keys.append(found)
                    counts.append(n * teaching)
                for t in some:
                    if teaching:
                        words.update(t.split())
                    else:
                        words.update(dict.fromkeys(t.split(), 0))
        rows = []
        for kind, (found, n) in enumerate((summed(keys, counts), summed(
                [np.fromiter(map(word_key, words), np.uint64, len(words))], [np.fromiter(words.values(), np.int64, len(words))]))):
            part = slice_of(found, slices)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(slices + 1, dtype=np.uint64))
            for i in np.flatnonzero(np.diff(edges)):
                own = order[edges[i]:edges[i + 1]]
                rows.append((int(frame["bucket"].iloc[0]), kind, int(i), found[own].tobytes(), n[own].tobytes()))
        return pd.DataFrame(rows, columns=["bucket", "kind", "slice", "keys", "counts"])

    asked = written(dealt.groupBy("bucket").applyInPandas(
        gather, "bucket int, kind int, slice int, keys binary, counts binary")
                    .withColumn("block", F.col("bucket") % blocks), "context-tree")

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        found, n = summed([np.frombuffer(k, np.uint64) for k in frame["keys"]], [np.frombuffer(c, np.int64) for c in frame["counts"]])
        return pd.DataFrame({"kind": frame["kind"].iloc[0], "slice": frame["slice"].iloc[0], "key": found.view(np.int64), "n": n})

    added = asked.groupBy("kind", "slice", "block").applyInPandas(add, "kind int, slice int, key long, n long")
    known = written(added if blocks == 1 else added.groupBy("kind", "slice", "key").agg(F.sum("n").alias("n")), "context-tree")
    sizes = {r.kind: r for r in known.groupBy("kind").agg(
        F.count("n").alias("n"), F.count_if(F.col("n") > 0).alias("known"), F.sum("n").alias("tokens")).collect()}
    n_tokens, n_words = (sizes[1].tokens, sizes[1].known) if 1 in sizes else (0, 0)

    groups = -(-sizes[0].n // group_strings) if 0 in sizes else 1
    shared = (1 << 8 * SHARED_BYTES) - 1
    strings = known.where("kind = 0").withColumn(
        "group", F.pmod(F.xxhash64(F.shiftright("key", 8).bitwiseAND(F.lit(shared))), F.lit(groups)))

    def tops(frame: pd.DataFrame) -> pd.DataFrame:
        codes, zeros, ones, level, *_ = subtree(frame["key"].to_numpy().view(np.uint64), frame["n"].to_numpy(), depth, SHARED_BYTES)
        return pd.DataFrame({"code": codes.astype(np.int64), "zeros": zeros, "ones": ones, "log_weighted": level.log_weighted})

    def mixture(frame: pd.DataFrame) -> pd.DataFrame:
        found = top_mixture(frame["code"].to_numpy().astype(np.uint64), *(frame[c].to_numpy() for c in ("zeros", "ones", "log_weighted")))
        return pd.DataFrame([[x.tobytes() for x in found]], columns=["code", "a", "b", "c"])

    # One entry for each node after two bytes: under 2^24 whatever the corpus, some 100,000 in plain text.
    top = (strings.groupBy("group").applyInPandas(tops, "code long, zeros double, ones double, log_weighted double")
           .groupBy(F.col("code").bitwiseAND(F.lit(255)).alias("node"))
           .applyInPandas(mixture, "code binary, a binary, b binary, c binary")).collect()
    nodes = np.frombuffer(b"".join(r.code for r in top), np.uint64)
    order = np.argsort(nodes)
    upper = docs.sparkSession.sparkContext.broadcast(
        (nodes[order], *(np.frombuffer(b"".join(r[i] for r in top), float)[order] for i in (1, 2, 3))))

    def predict(frame: pd.DataFrame) -> pd.DataFrame:
        """Log10 probability of the last byte of each string after the others."""
        codes, _, _, _, at, below, seen, one = subtree(
            frame["key"].to_numpy().view(np.uint64), frame["n"].to_numpy(), depth, SHARED_BYTES)
        nodes, *mixed = upper.value
        place = np.searchsorted(nodes, codes & np.uint64((1 << 8 * SHARED_BYTES) - 1))
        a, b, c = (x[place] for x in mixed)
        p = np.where(seen, a[at] + b[at] * below, c[at])
        value = np.log10(np.where(one, p, 1 - p)).reshape(-1, 8).sum(1)
        return pd.DataFrame({"kind": 0, "slice": frame["slice"], "key": frame["key"], "value": value})

    values = written(strings.groupBy("group").applyInPandas(predict, "kind int, slice int, key long, value double")
                     .unionByName(known.where("kind = 1").select("kind", "slice", "key", F.col("n").cast("double").alias("value"))),
                     "context-tree")

    def answer(asked: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        keys = values["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, value = keys[order], values["value"].to_numpy()[order]
        found = [value[np.searchsorted(keys, np.frombuffer(k, np.uint64))].tobytes() for k in asked["keys"]]
        return pd.DataFrame({"bucket": asked["bucket"], "kind": asked["kind"], "keys": asked["keys"], "values": found})

    each = values.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    answered = (asked.groupBy("kind", "slice", "block").cogroup(each.groupBy("kind", "slice", "block"))
                .applyInPandas(answer, "bucket int, kind int, keys binary, values binary"))
    smoothed = n_tokens + 0.1 * (n_words + 1)

    def score(frame: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        tables = []
        for kind in (0, 1):
            own = answered[answered["kind"] == kind]
            keys = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(k, np.uint64) for k in own["keys"])])
            value = np.concatenate([np.zeros(0), *(np.frombuffer(v, float) for v in own["values"])])
            order = np.argsort(keys)
            tables.append((keys[order], value[order]))
        (keys, value), (word_keys, word_counts) = tables
        texts, scores, base, n_words, n_known = as_bytes(frame["text"]), [], [], [], []
        for low, high in chunks(texts):
            strings, begin = byte_strings(texts[low:high], depth)
            scores.append(np.add.reduceat(value[np.searchsorted(keys, strings)], begin))
            number: dict[bytes, int] = {b"": 0}
            ids = [[number.setdefault(w, len(number)) for w in t.split()] + [0] for t in texts[low:high]]
            count = word_counts[np.searchsorted(word_keys, np.fromiter(map(word_key, number), np.uint64, len(number)))]
            logs = np.log10((count + 0.1) / smoothed)
            for x in ids:
                base.append(logs[x].sum())
                n_words.append(len(x))
                n_known.append(int((count[x] > 0).sum()))
        score = np.concatenate(scores)
        size = np.array([len(t) + 1 for t in texts])
        return pd.DataFrame({"doc_id": frame["doc_id"], "n_tokens": n_words, "n_known": n_known, "train_tokens": n_tokens,
                             "base_score": base, "score": score, "bits_per_byte": -score / math.log10(2) / size})

    # Ids travel as text, for a null would turn long ids into rounded numbers.
    named = dealt.withColumn("doc_id", F.col("doc_id").cast("string"))
    scored = named.groupBy("bucket").cogroup(answered.groupBy("bucket")).applyInPandas(
        score, "doc_id string, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
    return scored.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents by a model of those outside one fold in ten, which is marked as held out."""
    fold = held_out(F.col("doc_id"), 10, 0)
    scored = score_texts(read_corpus(spark, base_dir, "documents").withColumn("trains", ~fold))
    return scored.select("doc_id", fold.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
