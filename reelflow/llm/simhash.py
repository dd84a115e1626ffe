"""Near-duplicate documents by SimHash fingerprints a few bits apart.

The fingerprints form a binary trie that is joined with itself: pairs of nodes
are walked down together, their differing bits are counted, and a pair is left
as soon as it differs too much. Two fingerprints with at most three different
bits have at most one of them in one half, so the join runs twice, once with
each half on top and one difference allowed there (half of those allowed in
all); this keeps the upper levels thin. Subtrees are joined by different tasks,
and a task reports links that connect its groups instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelflow.llm.components import connected_components
from reelflow.llm.corpus import join_counted, read_corpus, written

SHINGLE_WORDS = 3
MAX_BITS = 3
BITS = 64

#: Fingerprints that a subtree holds on average, how many times that at most, and node pairs that a task walks at a time.
SUBTREE = 8_192
HEAVY = 4
WALKED = 1 << 20


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: bit by bit the majority of its shingles' hashes, 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), ">u8", n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of a column of texts, as the signed long with the same bits."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


class _Groups:
    """Union of indexes; ``root`` holds the smallest index of each group."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(nearer := self.root[self.root], self.root):
                self.root = nearer


def trie_links(values: np.ndarray, first: tuple[int, int], second: tuple[int, int], max_bits: int = MAX_BITS) -> np.ndarray:
    """Join two subtrees of a sorted array of distinct fingerprints.

    ``first`` and ``second`` are their index ranges, equal for a subtree with
    itself; the walk begins at the root above both. Returns for each index the
    smallest index that it is linked to through pairs within ``max_bits``, of
    which at most ``max_bits // 2`` stand in the upper half.
    """
    n, groups = len(values), _Groups(len(values))
    near = np.flatnonzero(np.bitwise_count(values[1:] ^ values[:-1]) <= max_bits)
    groups.join(near, near + 1)
    stack = [(np.array([[*first, *second, 0]]), 0)]
    ones = {}
    while stack:
        pairs, level = stack.pop()
        if len(pairs) > WALKED:
            half = len(pairs) // 2
            stack += [(pairs[half:], level), (pairs[:half], level)]
            continue
        # Leave pairs whose fingerprints are in one group already.
        change = np.concatenate([[0], np.cumsum(groups.root[1:] != groups.root[:-1])])
        a, b, c, d, bits = pairs.T
        done = (change[a] == change[b - 1]) & (change[c] == change[d - 1]) & (groups.root[a] == groups.root[c])
        small = ~done & (((b - a) * (d - c) <= 16) | (level == BITS))
        if small.any():
            a1, b1, c1, d1, _ = pairs[small].T
            width = d1 - c1
            size = (b1 - a1) * width
            of = np.repeat(np.arange(len(size)), size)
            k = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
            x, y = a1[of] + k // width[of], c1[of] + k % width[of]
            close = np.bitwise_count(values[x] ^ values[y]) <= max_bits
            groups.join(x[close], y[close])
        pairs = pairs[~done & ~small]
        if not len(pairs):
            continue
        if level not in ones:
            bit = (values >> np.uint64(BITS - 1 - level)) & np.uint64(1)
            ones[level] = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        a, b, c, d, bits = pairs.T
        m, o = b - (ones[level][b] - ones[level][a]), d - (ones[level][d] - ones[level][c])
        same = (a == c) & (b == d)
        budget = max_bits // 2 if level < BITS // 2 else max_bits
        below = np.concatenate([np.stack(x, 1) for x in (
            (a, m, c, o, bits), (m, b, o, d, bits), (a, m, o, d, bits + 1),
            (m[~same], b[~same], c[~same], o[~same], bits[~same] + 1))])
        keep = (below[:, 1] > below[:, 0]) & (below[:, 3] > below[:, 2]) & (below[:, 4] <= budget)
        stack.append((below[keep], level + 1))
    return groups.root


def _indexes(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The ranges of ``count`` indexes from each ``first``, one after the other."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def subtrees(halves: DataFrame, n: int, size: int = SUBTREE) -> tuple[list[np.ndarray], int]:
    """Cut the tries of ``halves`` (half, value) over ``n`` fingerprints each into subtrees.

    Returns the smallest value that each subtree can hold, for both halves,
    and the greatest depth of a cut. Subtrees of over ``HEAVY`` times ``size``
    fingerprints, as many near copies of one text make them, are cut further.
    """
    depth = min(24, max(0, math.ceil(math.log2(max(n, 1) / size))))
    even = np.array([i << (BITS - depth) for i in range(1 << depth)], np.uint64)
    starts, inside = [even, even], halves
    while 0 < depth < BITS:
        top = F.shiftrightunsigned("value", BITS - depth)
        heavy = inside.groupBy("half", top.alias("top")).count().where(F.col("count") > HEAVY * size).drop("count").collect()
        if not heavy:
            break
        tops = F.broadcast(halves.sparkSession.createDataFrame(heavy, "half int, top long"))
        inside = halves.withColumn("top", top).join(tops, ["half", "top"], "left_semi").drop("top")
        step = min(4, BITS - depth)
        for half in (0, 1):
            parts = [((r.top << step) + i) << (BITS - depth - step) for r in heavy if r.half == half for i in range(1 << step)]
            starts[half] = np.union1d(starts[half], np.array(parts, np.uint64) & np.uint64(2**BITS - 1))
        depth += step
    return starts, depth


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, subtree: int = SUBTREE) -> DataFrame:
    """Links (a, b) that connect all ``fingerprints`` (column fingerprint, distinct) within ``max_bits`` bits."""
    fp = F.col("fingerprint")
    turned = F.shiftleft(fp, 32).bitwiseOR(F.shiftrightunsigned(fp, 32))
    halves = fingerprints.select(F.posexplode(F.array(fp, turned)).alias("half", "value"))
    starts, depth = subtrees(halves, fingerprints.count(), subtree)
    # The bits in which the tops of two subtrees may differ.
    flips = np.array([sum(1 << (BITS - 1 - i) for i in (*upper, *lower))
                      for k in range(max_bits // 2 + 1) for upper in combinations(range(min(depth, BITS // 2)), k)
                      for m in range(max_bits - k + 1) for lower in combinations(range(BITS // 2, depth), m)], np.uint64)

    def pair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for half, tops in enumerate(starts):
                values = frame["value"].to_numpy(np.int64)[frame["half"].to_numpy() == half]
                own, at = np.unique(np.searchsorted(tops, values.view(np.uint64), "right") - 1, return_inverse=True)
                free = (np.append(tops[1:], np.uint64(0)) - tops - np.uint64(1))[own]
                of, flip = np.nonzero((free[:, None] & flips) == 0)
                first = tops[own[of]] ^ flips[flip]
                low = np.searchsorted(tops, first, "right") - 1
                count = np.searchsorted(tops, first | free[of], "right") - low
                of, other = np.unique(np.stack([np.repeat(of, count), _indexes(low, count)]), axis=1)
                count = np.bincount(of, minlength=len(own))
                begin = np.cumsum(count) - count
                for rows in np.array_split(np.arange(len(values)), count[at].sum() // WALKED + 1):
                    copies = count[at[rows]]
                    a, b = np.repeat(own[at[rows]], copies), other[_indexes(begin[at[rows]], copies)]
                    yield pd.DataFrame({"half": half, "value": np.repeat(values[rows], copies),
                                        "low": tops[np.minimum(a, b)].view(np.int64), "high": tops[np.maximum(a, b)].view(np.int64)})

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(frame["value"].to_numpy(np.int64).view(np.uint64))
        low, high = (frame[c].to_numpy(np.int64)[:1].view(np.uint64)[0] for c in ("low", "high"))
        edge = len(values) if low == high else int(np.searchsorted(values, high))
        second = (0, len(values)) if low == high else (edge, len(values))
        if edge == 0 or second[0] == second[1]:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        root = trie_links(values, (0, edge), second, max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        whole = values if frame["half"].iloc[0] == 0 else (values << np.uint64(32)) | (values >> np.uint64(32))
        return pd.DataFrame({"a": whole[linked].view(np.int64), "b": whole[root[linked]].view(np.int64)})

    paired = halves.mapInPandas(pair, "half int, value long, low long, high long")
    return paired.groupBy("half", "low", "high").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): fingerprint, text_hash, component_id and root.

    ``component_id`` is the smallest id that a document reaches over links of
    at most ``max_bits`` differing bits. Texts without words share fingerprint
    zero. Repeated rows stay; a null id belongs to its group but never names
    it, and a group of null ids has a null name. ``root``, a fingerprint of the
    group, tells those apart too. Further columns are ignored.
    """
    hashed = written(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                 fingerprint(F.col("text"), shingle).alias("fingerprint")), "simhash")
    counted = written(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")),
                      "simhash")
    roots = connected_components(near_links(counted.select("fingerprint"), max_bits))
    rooted = counted.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return join_counted(hashed, written(rooted.join(names, "root").select("fingerprint", "component_id", "root", "n"), "simhash"),
                        "fingerprint", "n")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One row of every near-duplicate group of ``docs``, with all its columns.

    The row with the smallest id stays; between equal ids a hash of the text
    decides, and of rows that are equal in both, one.
    """
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    rows = near_duplicates(docs).groupBy("root", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    chosen = written(rows.groupBy("root").agg(F.min_by(F.struct("doc_id", "text_hash", "copies"), first).alias("c"))
                     .select("c.*"), "simhash").distinct()
    # The documents travel as one column, so that none of theirs is taken for a key.
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    kept = whole.join(chosen, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
    repeated = kept.where("copies > 1").dropDuplicates(["id", "hash"])
    return kept.where("copies = 1").unionByName(repeated).select("doc.*")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(read_corpus(spark, base_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
