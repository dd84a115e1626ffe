"""Draws documents that read like a target text, by importance resampling.

A document's weight is the mean of its features' gains: the log ratio of a
feature's share in the target to its share in all documents. Features are words
and pairs of words, hashed into buckets. Perturbed by Gumbel noise, the highest
weights are a random draw without replacement.

Line breaks separate words, so a text is a sequence of lines, and many lines
stand in many documents. Every distinct line of the corpus is split into
features once; its counts are multiplied by its occurrences, and its sum of
gains is joined to the documents that hold it. Pairs of words that stand on both
sides of a line break belong to no line and are added for each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reelflow.llm.corpus import join_counted, read_corpus, written
from reelflow.operators.ranking import global_rank

BUCKETS = 10_000

#: Bytes as they count in words: digits, small letters and all beyond ASCII stay, capitals become small, others part words.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def words(line: bytes) -> list[bytes]:
    return line.translate(_WORD_BYTES).split()


def feature_buckets(line: bytes) -> np.ndarray:
    """The bucket of every word and every pair of neighbouring words of a line."""
    found = words(line)
    single = [*map(crc32, found)]
    pairs = map(crc32, found[1:], map(crc32, repeat(b" "), single))
    return (np.array([*single, *pairs], np.uint32) % BUCKETS).astype("<u2")


def line_keys_and_joints(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """Keys of the lines that hold a word, and the buckets of word pairs across line breaks."""
    keys, joints, last = [], [], None
    for line in text.split(b"\n"):
        plain = line.translate(_WORD_BYTES).strip()
        if plain:
            keys.append(xxh3_128_digest(line))
            if last is not None:
                joints.append(crc32(last + b" " + plain.partition(b" ")[0]) % BUCKETS)
            last = plain.rpartition(b" ")[2]
    return keys, np.array(joints, "<u2")


class Segments:
    """A table (doc_id, text) taken apart: ``docs`` with the lines of each document, ``lines`` with the features of each distinct line."""

    def __init__(self, docs: DataFrame):
        def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = [line_keys_and_joints(t) for t in batch["text"].cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "row": batch["row"], "doc_id": batch["doc_id"],
                    "keys": pa.array([k for k, _ in parts], pa.list_(pa.binary())),
                    "buckets": pa.array([j.tobytes() for _, j in parts], pa.binary())})

        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lines = batch["line"].cast(pa.binary()).to_pylist()
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(map(xxh3_128_digest, lines), pa.binary()), "n": batch["n"],
                    "buckets": pa.array([feature_buckets(line).tobytes() for line in lines], pa.binary())})

        text = F.coalesce("text", F.lit(""))
        self.docs = written(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
                            .mapInArrow(take_apart, "row long, doc_id long, keys array<binary>, buckets binary"), "importance")
        lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
        self.lines = written(lines.mapInArrow(split, "key binary, n long, buckets binary").where(F.length("buckets") > 0), "importance")

    def counts(self) -> np.ndarray:
        """How often each bucket occurs in all documents."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(BUCKETS, np.int64)
            for batch in batches:
                for buckets, n in zip(batch["buckets"].to_pylist(), batch["n"].to_pylist()):
                    np.add.at(total, np.frombuffer(buckets, "<u2"), n)
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(found, pa.int64()), "n": pa.array(total[found], pa.int64())})

        both = self.lines.select("buckets", "n").unionByName(self.docs.select("buckets", F.lit(1).cast("long").alias("n")))
        sums = both.mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
        counts = np.zeros(BUCKETS, np.int64)
        counts[[r.bucket for r in sums]] = [r.n for r in sums]
        return counts

    def gains(self, gain: np.ndarray) -> DataFrame:
        """One row per document: doc_id, its number of features and the sum of their gains."""

        @F.pandas_udf("long")
        def summed(buckets):
            return buckets.map(lambda b: int(gain[np.frombuffer(b, "<u2")].sum())).astype("int64")

        n_features = (F.length("buckets") / 2).cast("long").alias("n_features")
        lines = self.lines.select("key", "n", n_features, summed("buckets").alias("gain"))
        held = join_counted(self.docs.select("row", F.explode("keys").alias("key")), lines, "key", "n")
        joints = self.docs.select("row", "doc_id", n_features, summed("buckets").alias("gain"))
        return (joints.unionByName(held.drop("key"), allowMissingColumns=True).groupBy("row")
                .agg(F.max("doc_id").alias("doc_id"), F.sum("n_features").alias("n_features"), F.sum("gain").alias("gain")))


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in ``target`` to that in ``source``, one occurrence added to each."""
    to, of = float(target.sum() + BUCKETS), float(source.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * of / ((s + 1) * to))) for t, s in zip(target.tolist(), source.tolist())], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable that follows from the seed and the id alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its weight, its score and its rank in the draw.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn: those with the highest scores, ties to the smaller id. The others'
    rank is null. Null and empty texts have no features and weight 0. Repeated
    rows are documents of their own; a null id draws its noise as an empty one
    and loses ties. Further columns are ignored. Without any target text, rare
    features weigh most; no documents give no rows.
    """
    segments = Segments(docs)
    gain = bucket_gains(Segments(target.select(F.lit(None).cast("long").alias("doc_id"), "text")).counts(), segments.counts())
    total, n = F.col("gain"), F.col("n_features")
    floored = F.when(n > 0, ((total - F.pmod(total, n)) / n).cast("long")).otherwise(0)
    scored = written(segments.gains(gain).select("row", "doc_id", "n_features", floored.alias("weight"))
                     .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "importance")

    # A text of w words has w words and w - 1 pairs.
    long_enough = F.col("n_features") >= 2 * min_words - 1
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = global_rank(scored.where(long_enough), [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")])
    place = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")
    return (ranked.unionByName(scored.where(~long_enough), allowMissingColumns=True)
            .select("doc_id", "n_features", "weight", "score", place.alias("rank")))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of all documents, drawn to read like the benchmark's texts."""
    return resample(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
