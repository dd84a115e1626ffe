"""Blocked top-k scoring of queries against candidates by factor dot product.

Used for recommendations (users against titles) and similar titles (titles
against titles). No (query, candidate) pair is ever a row: candidates are cut
into blocks of bounded size, queries into groups of bounded size, and each
(block, group) meets once inside a ``cogroup(...).applyInPandas`` task that
multiplies the two factor matrices with NumPy, masks excluded candidates and
keeps the k best per query. With more than one block the per-block winners
(at most k per query and block) are merged with a per-query window.

Most pairs are never multiplied. A dot product is at most the product of the two
vectors' lengths, so each task takes its candidates from the longest to the
shortest and leaves a query once no shorter one can reach its k-th best score.
For the same reason the block of the longest candidates is scored first, and only
queries that a shorter candidate could still serve meet the other blocks. Cosines
don't depend on lengths, so for them every pair is multiplied.

Once a query has k scores, products in single precision are enough to tell which
candidates may beat the k-th, by a margin wider than any rounding error. Only these
few are scored again in double precision, so no result depends on the quick products.

Memory per task is bounded by ``block_rows`` x ``group_rows`` x rank, whatever
the catalog or user count; the candidate blocks are replicated once per query
group and the queries once per block, both through ordinary shuffles.

Ordering is by score descending, then candidate id ascending, so results are
deterministic and ties never depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType([
    T.StructField("qid", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("cid", T.LongType()),
    T.StructField("score", T.DoubleType()),
])

CHUNK = 256           # queries multiplied at a time inside a task
MIN_GROUP = 1000      # fewest queries per group when spreading groups over cores
FIRST_STRETCH = 256   # candidates scored first; each further stretch is twice as long,
LONGEST_STRETCH = 4096    # up to this, so that its scores stay in the processor's cache
ROUNDING = 1 + 1e-9   # what a computed dot product may exceed the product of the lengths by


def _keep_best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best scores of every row with their ids, best first, ties to the lower id."""
    if scores.shape[1] > k:
        best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        kth = np.take_along_axis(scores, best, axis=1).min(axis=1)
        tied = np.isfinite(kth) & ((scores >= kth[:, None]).sum(axis=1) > k)
        for row in np.flatnonzero(tied):
            at = np.flatnonzero(scores[row] >= kth[row])
            best[row] = at[np.lexsort((ids[row, at], -scores[row, at]))[:k]]
        scores, ids = np.take_along_axis(scores, best, axis=1), np.take_along_axis(ids, best, axis=1)
    order = np.lexsort((ids, -scores), axis=1)
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def _barred(q: pd.DataFrame, cids: np.ndarray, order: np.ndarray, genres: np.ndarray | None,
            exclude_self: bool) -> np.ndarray | None:
    """Which candidates (columns) must not be returned for which queries (rows); None if all may.
    ``order`` sorts the candidates' ids."""
    if not (exclude_self or "excl" in q or "genre" in q):
        return None
    barred = np.zeros((len(q), len(cids)), dtype=bool)

    def bar(rows: np.ndarray, ids: np.ndarray) -> None:
        at = order[np.minimum(np.searchsorted(cids, ids, sorter=order), len(cids) - 1)]
        hit = cids[at] == ids
        barred[rows[hit], at[hit]] = True

    if exclude_self:
        bar(np.arange(len(q)), q["qid"].to_numpy(dtype=np.int64))
    if "excl" in q:
        lists = [np.asarray(x if x is not None else [], dtype=np.int64) for x in q["excl"]]
        bar(np.repeat(np.arange(len(q)), [len(x) for x in lists]), np.concatenate(lists))
    if "genre" in q:
        wanted = pd.to_numeric(q["genre"], errors="coerce").to_numpy(dtype=float)
        for genre in np.unique(wanted[~np.isnan(wanted)]):
            barred[wanted == genre] |= (genres >> int(genre)) & 1 == 0
    return barred


def _quick(vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The vectors divided by ``lengths`` (zeros stay), in single precision."""
    return (vectors / np.where(lengths > 0, lengths, 1.0)[:, None]).astype(np.float32)


def _block_top_k(k: int, cosine: bool, round_digits: int | None, exclude_self: bool, scored: Accumulator | None):
    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        found = {"qid": [np.empty(0, np.int64)], "rank": [np.empty(0, np.int32)],
                 "cid": [np.empty(0, np.int64)], "score": [np.empty(0)]}
        if not (q.empty or c.empty):
            cmat = np.stack(c["features"].to_numpy()).astype(np.float64)
            lengths = np.sqrt((cmat * cmat).sum(axis=1))
            longest = np.argsort(-lengths, kind="stable")
            longest = longest[np.isfinite(lengths[longest])]
            cmat, lengths = cmat[longest], lengths[longest]
            cids = c["cid"].to_numpy(dtype=np.int64)[longest]
            order = np.argsort(cids)
            genres = c["genre_mask"].to_numpy(dtype=np.int64)[longest] if "genre_mask" in c else None
            quick = _quick(cmat, lengths if cosine else lengths[:1])
            for start in range(0, len(q), CHUNK):
                some = q.iloc[start:start + CHUNK]
                scores, ids = best_of(some, cmat, quick, lengths, cids, _barred(some, cids, order, genres, exclude_self))
                if "floor" in some:
                    scores[scores < some["floor"].to_numpy(dtype=float)[:, None]] = -np.inf
                rows, places = np.nonzero(np.isfinite(scores))
                for name, values in (("qid", some["qid"].to_numpy(dtype=np.int64)[rows]), ("rank", (places + 1).astype(np.int32)),
                                     ("cid", ids[rows, places]), ("score", scores[rows, places])):
                    found[name].append(values)
        return pd.DataFrame({name: np.concatenate(parts) for name, parts in found.items()})

    def best_of(q, cmat, quick, lengths, cids, barred) -> tuple[np.ndarray, np.ndarray]:
        qmat = np.stack(q["features"].to_numpy()).astype(np.float64)
        qlengths = np.sqrt((qmat * qmat).sum(axis=1))
        qquick = _quick(qmat, qlengths)
        # What a quick product of 1 stands for, and the most that it can be off.
        unit = np.ones(len(q)) if cosine else qlengths * lengths.max(initial=0.0)
        margin = (qmat.shape[1] + 4) * 2.0 ** -22
        scores, ids = np.full((len(q), k), -np.inf), np.full((len(q), k), np.iinfo(np.int64).max)
        floor = q["floor"].to_numpy(dtype=float) if "floor" in q else np.full(len(q), -np.inf)

        def exact(products, norms):
            if cosine:
                with np.errstate(divide="ignore", invalid="ignore"):
                    products = products / norms
            products = products if round_digits is None else np.round(products, round_digits)
            return np.where(np.isfinite(products), products, -np.inf)

        def all_of(left, low, high):
            new = exact(qmat[left] @ cmat[low:high].T, np.outer(qlengths[left], lengths[low:high]) if cosine else None)
            if barred is not None:
                new[barred[left, low:high]] = -np.inf
            return left, new, np.broadcast_to(cids[low:high], new.shape)

        def promising(left, low, high):
            """Scores of the candidates that may be among the best, side by side for each query that has any."""
            with np.errstate(divide="ignore", invalid="ignore"):
                least = np.where(unit[left] > 0, np.maximum(scores[left, -1], floor[left]) / unit[left] - margin, -np.inf)
            near = qquick[left] @ quick[low:high].T
            at = np.flatnonzero(near >= least.astype(np.float32)[:, None])
            if 8 * len(at) > near.size:
                return all_of(left, low, high)
            rows, columns = np.divmod(at, high - low)
            columns += low
            if barred is not None:
                allowed = ~barred[left[rows], columns]
                rows, columns = rows[allowed], columns[allowed]
            some, first, counts = np.unique(rows, return_index=True, return_counts=True)
            row = np.repeat(np.arange(len(some)), counts)
            place = np.arange(len(rows)) - np.repeat(first, counts)
            new = np.full((len(some), counts.max(initial=0)), -np.inf)
            new_ids = np.full(new.shape, np.iinfo(np.int64).max)
            queries = left[rows]
            new[row, place] = exact(np.einsum("ij,ij->i", qmat[queries], cmat[columns]), qlengths[queries] * lengths[columns])
            new_ids[row, place] = cids[columns]
            return left[some], new, new_ids

        left, low, high = np.arange(len(q)), 0, min(FIRST_STRETCH, len(cids))
        while low < len(cids):
            if not cosine:
                left = left[np.maximum(scores[left, -1], floor[left]) <= qlengths[left] * lengths[low] * ROUNDING]
            if not len(left):
                break
            if scored is not None:
                scored.add(len(left) * (high - low))
            some, new, new_ids = (promising if low else all_of)(left, low, high)
            if len(some):
                scores[some], ids[some] = _keep_best(np.hstack([scores[some], new]), np.hstack([ids[some], new_ids]), k)
            low, high = high, min(high + min(2 * (high - low), LONGEST_STRETCH), len(cids))
        return scores, ids

    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, *,
          exclude: DataFrame | None = None, exclude_self: bool = False, cosine: bool = False,
          round_digits: int | None = None, block_rows: int = 50000,
          group_rows: int = 50000, scored: Accumulator | None = None) -> DataFrame:
    """The k best candidates per query.

    queries     ``qid bigint, features array<float|double>`` and optionally
                ``genre int`` (only candidates whose ``genre_mask`` has that bit)
    candidates  ``cid bigint, features array<...>`` and optionally ``genre_mask bigint``
    exclude     optional ``(qid, cid)`` pairs never to return (e.g. rated titles)
    cosine      score by cosine instead of the plain dot product
    round_digits  round scores before ranking (stable ties for cosines)
    scored      counts the pairs that were multiplied, once the result is computed

    Returns ``qid, rank (1..k, dense), cid, score``.
    """
    def vectors(df: DataFrame) -> Column:
        # Single precision is kept: it takes half the room on its way to the tasks, which compute in double.
        kind = "float" if isinstance(df.schema["features"].dataType.elementType, T.FloatType) else "double"
        return F.transform("features", lambda x: x.cast(kind)).alias("features")

    # Both sides are checkpointed (written under spark.checkpoint.dir) so that
    # sizing them and scoring them reuse one computation of their inputs.
    queries = (queries.where(F.col("features").isNotNull())
               .select(*[c for c in queries.columns if c != "features"], vectors(queries))
               .checkpoint(eager=True))
    candidates = (candidates.where(F.col("features").isNotNull())
                  .select(*[c for c in candidates.columns if c != "features"], vectors(candidates))
                  .checkpoint(eager=True))
    n_cand = candidates.count()
    n_query = queries.count()
    if n_cand == 0 or n_query == 0:
        return queries.sparkSession.createDataFrame([], RESULT_SCHEMA)
    fn = _block_top_k(int(k), cosine, round_digits, exclude_self, scored)
    if n_cand <= block_rows or cosine or round_digits is not None:
        return _merged(_best_of_blocks(queries, candidates, exclude, fn, n_query, n_cand, block_rows, group_rows), k, n_cand > block_rows)

    candidates = candidates.withColumn("length", _length("features"))
    cut = candidates.agg(F.percentile_approx("length", 1 - block_rows / n_cand, 100_000)).first()[0]
    longest = candidates.where(F.col("length") > cut).drop("length")
    first = _best_of_blocks(queries, longest, exclude, fn, n_query, block_rows, block_rows, group_rows).checkpoint(eager=True)
    # A query is done when its k-th best score is out of reach for all other candidates.
    floors = first.where(F.col("rank") == int(k)).select("qid", F.col("score").alias("floor"))
    unsettled = (queries.join(floors, "qid", "left").withColumn("floor", F.coalesce("floor", F.lit(-math.inf)))
                 .where(F.col("floor") <= _length("features") * cut * ROUNDING).checkpoint(eager=True))
    n_unsettled = unsettled.count()
    if n_unsettled == 0:
        return first
    if exclude is not None:
        exclude = exclude.join(unsettled.select("qid"), "qid", "left_semi")
    others = candidates.where(F.col("length") <= cut).drop("length")
    return _merged(first.unionByName(_best_of_blocks(unsettled, others, exclude, fn, n_unsettled, n_cand, block_rows, group_rows)), k)


def _length(features: str) -> Column:
    return F.sqrt(F.aggregate(features, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _merged(best: DataFrame, k: int, several: bool = True) -> DataFrame:
    """The k best of what ``several`` blocks found for each query."""
    if not several:
        return best
    w = Window.partitionBy("qid").orderBy(F.desc("score"), F.asc("cid"))
    return best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= int(k))


def _best_of_blocks(queries: DataFrame, candidates: DataFrame, exclude: DataFrame | None, fn: Callable,
                    n_query: int, n_cand: int, block_rows: int, group_rows: int) -> DataFrame:
    """The best candidates of every block for each query, ranked within the block."""
    n_blocks = max(1, math.ceil(n_cand / block_rows))
    # Enough query groups to bound memory, and to use the cluster's cores when
    # there are many queries (each group keeps at least MIN_GROUP queries).
    cores = queries.sparkSession.sparkContext.defaultParallelism
    n_groups = max(1, math.ceil(n_query / group_rows),
                   min(cores, n_query // MIN_GROUP))

    def block_of(col):
        return F.pmod(F.xxhash64(col), F.lit(n_blocks)).cast("int")

    def group_of(col):
        return F.pmod(F.xxhash64(col, F.lit(7)), F.lit(n_groups)).cast("int")

    q = (queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
         .withColumn("grp", group_of(F.col("qid"))))
    if exclude is not None:
        ex = (exclude.select("qid", "cid").withColumn("block", block_of(F.col("cid")))
              .groupBy("qid", "block").agg(F.collect_list("cid").alias("excl")))
        q = q.join(ex, ["qid", "block"], "left")
    c = (candidates.withColumn("block", block_of(F.col("cid")))
         .withColumn("grp", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))))

    return q.groupBy("block", "grp").cogroup(c.groupBy("block", "grp")).applyInPandas(fn, RESULT_SCHEMA)
