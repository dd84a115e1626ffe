"""Documents that hold benchmark items, word for word or slightly edited.

A random walk over the words of a text (the CGK embedding) repeats some of them
by coin tosses that depend on the word; after an edit two walks soon fall into
step again, so a small edit distance becomes a small Hamming distance. Words
sampled at a few steps of the walk then agree with fair probability, and
repeated walks and samples reach the wanted recall. Windows that agree with an
item are aligned with it exactly.

An edit breaks two word pairs at most, so only windows with enough word pairs of
the benchmark are walked. Items are compared in length classes by their first
words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.corpus import read_corpus

#: Least share of an item's words that must stand unedited, and sampling of the walks.
#: These walks find 99 of 100 items of 15 to 55 words that have the most edits allowed.
SIMILARITY = 0.8
WALKS = 32
SAMPLES_PER_WALK = 8
SAMPLED_STEPS = 2

#: Items are searched in blocks of about so many characters.
BLOCK_CHARS = 20_000_000

#: Bytes of text that a task numbers and searches at a time; a longer text is searched whole.
SEARCHED_BYTES = 16_000_000

MATCH = "doc_id long, item_id long, first_word long, n_words long, edits long, similarity double"


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII blanks, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def alignment(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Fewest edited words that turn a stretch of ``words`` into ``item``; its start and end."""
    m = len(words)
    cost, start, at = np.zeros(m + 1, np.int64), np.arange(m + 1), np.arange(m + 1)
    for i, word in enumerate(item):
        swap, skip = cost[:-1] + (words != word), cost[1:] + 1
        best = np.concatenate([[i + 1], np.minimum(swap, skip)])
        begun = np.concatenate([[0], np.where(swap <= skip, start[:-1], start[1:])])
        # Words of the text that the item lacks are stepped over from the left.
        behind = best - at
        low = np.minimum.accumulate(behind)
        source = np.maximum.accumulate(np.where(behind == low, at, 0))
        cost, start = low + at, begun[source]
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end]), end


def among(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in the sorted array ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.searchsorted(known, values).clip(max=len(known) - 1)
    return at, known[at] == values


class ItemSearch:
    """Finds a block of items (id, words) in documents."""

    def __init__(self, items: list[tuple[int, list[bytes]]], similarity: float = SIMILARITY, walks: int = WALKS,
                 samples: int = SAMPLES_PER_WALK, steps: int = SAMPLED_STEPS):
        self.similarity = similarity
        self.number = {w: i for i, w in enumerate(sorted({w for _, words in items for w in words}), 1)}
        self.items = [(id_, np.array([self.number[w] for w in words], np.int64)) for id_, words in items if words]
        rng = np.random.default_rng(1)
        by_length = sorted(range(len(self.items)), key=lambda i: len(self.items[i][1]))
        self.classes = []
        while by_length:
            width = len(self.items[by_length[0]][1])
            members = [i for i in by_length if len(self.items[i][1]) <= 1.25 * width]
            by_length = by_length[len(members):]
            plans = []
            for _ in range(walks):
                coins = rng.integers(1, 1 << 63, (2 * width, 2), np.uint64) | np.uint64(1)
                chosen = [np.sort(rng.choice(max(2 * width - 1, 1), min(steps, width), replace=False)) for _ in range(samples)]
                plans.append((coins, chosen))
            self.classes.append([width, self._edits(len(self.items[members[-1]][1])), members, plans, None])
        ids = np.concatenate([np.append(words, 0) for _, words in self.items]) if self.items else np.zeros(0, np.int64)
        self.pairs = np.unique(self._pairs(ids))
        self.lengths = np.array([len(words) for _, words in self.items], np.int64)
        self.most_edits = np.array([self._edits(n) for n in self.lengths], np.int64)
        self.least_pairs = np.array([(self._pairs(words) >= 0).sum() for _, words in self.items], np.int64) - 2 * self.most_edits
        self.item_pairs = np.unique(np.concatenate([np.zeros(0, np.int64)] + [
            i * len(self.pairs) + np.searchsorted(self.pairs, self._pairs(words)) for i, (_, words) in enumerate(self.items)]))
        begin = np.cumsum([0] + [len(words) + 1 for _, words in self.items])[:-1]
        for c in self.classes:
            width, edits, members, plans, _ = c
            c.append(min((self._pairs(self.items[i][1][:width]) >= 0).sum() for i in members) - 2 * edits)
            starts = begin[members] if len(members) else np.zeros(0, np.int64)
            c[4] = []
            for signature in self._signatures(ids, starts, width, plans):
                order = np.argsort(signature, kind="stable")
                c[4].append((signature[order], np.array(members)[order]))

    def _edits(self, n: int) -> int:
        return int((1 - self.similarity) * n + 1e-9)

    def _pairs(self, ids: np.ndarray) -> np.ndarray:
        """One number per word and its successor, -1 where either is unknown or both are equal, as in runs of one word."""
        return np.where((ids[1:] > 0) & (ids[:-1] > 0) & (ids[1:] != ids[:-1]), ids[:-1] * (len(self.number) + 1) + ids[1:], -1)

    @staticmethod
    def _signatures(ids: np.ndarray, starts: np.ndarray, width: int, plans: list) -> Iterator[np.ndarray]:
        """For every walk and sample, one number per window of ``width`` words: the words at the sampled steps."""
        for coins, chosen in plans:
            at, seen = starts.copy(), {}
            last, wanted = starts + width, {int(s) for steps in chosen for s in steps}
            for step in range(max(wanted) + 1):
                word = np.where(at < last, ids[np.minimum(at, len(ids) - 1)], -1)
                if step in wanted:
                    seen[step] = word
                a, b = coins[step]
                at += ((word.astype(np.uint64) * a + b) >> np.uint64(63)).astype(np.int64)
            for steps in chosen:
                signature = np.zeros(len(starts), np.int64)
                for step in steps:
                    signature = signature * 1_000_003 + seen[int(step)]
                yield signature

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, number of the item, first word, words and edits of the best match of each item in each text."""
        if not self.items:
            return
        numbered = [np.fromiter(map(self.number.get, w := words_of(t), repeat(0)), np.int64, len(w)) for t in texts]
        begin = np.cumsum([0] + [len(x) + 1 for x in numbered])
        ids = np.zeros(int(begin[-1]), np.int64)
        for at, x in zip(begin, numbered):
            ids[at:at + len(x)] = x
        pairs = self._pairs(ids)
        shared = np.zeros(len(pairs), bool)
        able = np.flatnonzero(pairs >= 0)
        shared[able] = among(self.pairs, pairs[able])[1]
        before = np.concatenate([[0], np.cumsum(shared)])
        candidates = [np.zeros(0, np.int64)]
        for width, edits, _, plans, tables, least in self.classes:
            # Pairs from each word up to the end of the longest stretch that can match.
            stop = np.minimum(np.arange(len(ids)) + width + edits - 1, len(pairs))
            enough = before[stop] - before[np.minimum(np.arange(len(ids)), len(pairs))] >= least
            starts = np.flatnonzero(enough & (ids > 0))
            for at in range(0, len(starts), 1 << 18):
                some = starts[at:at + (1 << 18)]
                for signature, (known, member) in zip(self._signatures(ids, some, width, plans), tables):
                    low, high = np.searchsorted(known, signature), np.searchsorted(known, signature, "right")
                    hit = np.flatnonzero(high > low)
                    n = (high - low)[hit]
                    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    candidates.append(np.repeat(some[hit], n) * len(self.items) + member[np.repeat(low[hit], n) + nth])
        start, item = np.divmod(np.unique(np.concatenate(candidates)), len(self.items))
        likely = np.concatenate([self._share_pairs(pairs, start[i:i + 65_536], item[i:i + 65_536])
                                 for i in range(0, len(start), 65_536)] or [np.zeros(0, bool)])
        yield from self._verified(ids, begin, zip(start[likely].tolist(), item[likely].tolist()))

    def _share_pairs(self, pairs: np.ndarray, start: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Whether the stretch from each start holds so many of its item's word pairs that it can match."""
        length, edits = self.lengths[item], self.most_edits[item]
        n = np.minimum(length + edits, len(pairs) - start).clip(0)
        of = np.repeat(np.arange(len(n)), n)
        at = start[of] + np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        key, held = among(self.pairs, pairs[at])
        held &= pairs[at] >= 0
        own = among(self.item_pairs, item[of[held]] * len(self.pairs) + key[held])[1]
        return np.bincount(of[held][own], minlength=len(n)) >= self.least_pairs[item]

    def _verified(self, ids, begin, candidates) -> Iterator[tuple[int, int, int, int, int]]:
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        done: dict[int, int] = {}
        for start, item in candidates:
            id_, words = self.items[item]
            edits = self._edits(len(words))
            # One alignment covers all starts up to an item's length ahead.
            if start <= done.get(item, -1):
                continue
            row = int(np.searchsorted(begin, start, "right")) - 1
            low, high = max(begin[row], start - edits), min(begin[row + 1] - 1, start + 2 * (len(words) + edits))
            part = ids[low:high]
            cost, first, end = alignment(words, part)
            done[item] = min(start + len(words), int(begin[row + 1]) - 1)
            if cost <= edits:
                found = (cost, int(low - begin[row]) + first, end - first)
                best[row, item] = min(best.get((row, item), found), found)
        for (row, item), (cost, first, n) in sorted(best.items()):
            yield row, item, first, n, cost


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The items of ``benchmark`` (item_id, text) that hold text, in blocks of bounded size."""
    items = benchmark.where("length(text) > 0").select("item_id", "text").distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield [(r.item_id, words_of(r.text)) for r in rows]


def parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``SEARCHED_BYTES`` each."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = (np.flatnonzero(np.diff(size // SEARCHED_BYTES)) + 1).tolist()
    return zip([0, *cuts], [*cuts, len(texts)])


def find_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for every item of ``benchmark`` (item_id, text) in every row of ``docs`` (doc_id, text).

    An item matches a stretch of a document if at most ``1 - similarity`` of its
    words are inserted, left out or replaced there. The row tells the stretch
    with the fewest edits. Null or empty texts and items match nothing; repeated
    rows of ``docs`` give repeated matches, and a null id stays null; further
    columns are ignored. The benchmark is searched in blocks of bounded size,
    each against all documents.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], MATCH)
    for block in item_blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemSearch(shared.value, similarity)
            for batch in batches:
                for low, high in parts(batch["text"]):
                    hits = list(index.search(batch["text"][low:high].to_pylist()))
                    row, item, first, n, edits = map(list, zip(*hits)) if hits else ([], [], [], [], [])
                    alike = [1 - e / index.lengths[i] for e, i in zip(edits, item)]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch["doc_id"][low:high].take(pa.array(row, pa.int64())),
                        "item_id": pa.array([index.items[i][0] for i in item], pa.int64()),
                        "first_word": pa.array(first, pa.int64()), "n_words": pa.array(n, pa.int64()),
                        "edits": pa.array(edits, pa.int64()), "similarity": pa.array(alike, pa.float64())})

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, MATCH))
    return found


def _holds_item(text: Column, block: Broadcast, similarity: float) -> Column:

    @F.pandas_udf("boolean")
    def holds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemSearch(block.value, similarity)
        for texts in batches:
            held = np.zeros(len(texts), bool)
            for low, high in parts(pa.array(texts, pa.string())):
                held[[low + hit[0] for hit in index.search(texts.iloc[low:high].tolist())]] = True
            yield pd.Series(held)

    return holds(text)


def without_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, with all their columns."""
    for block in item_blocks(benchmark):
        docs = docs.where(~_holds_item(F.col("text"), docs.sparkSession.sparkContext.broadcast(block), similarity))
    return docs


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_items(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
