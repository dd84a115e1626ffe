"""Nearest vectors by search in a graph of near neighbours.

NN-descent builds the graph: whoever is near my neighbours is probably near me.
A first graph links vectors that fall on the same side of random planes. In each
round every node introduces its neighbours to one another, and all keep the
nearest they have met. A query starts at its own node and follows links to ever
nearer nodes, until it has visited the neighbours of the nearest ones it knows.
All rounds are joins of link tables, so neither graph nor vectors meet on one machine.

Equal vectors are one node, so copies cost nothing and none is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.corpus import read_corpus, written

#: Links of a node to its nearest, and from those nodes that count it among theirs.
LINKS = 24
LINKS_BACK = 40

#: Rounds of introductions after the first graph.
ROUNDS = 3

#: Orders of the nodes by random planes, and rows that are compared in each order.
ORDERS = 4
COMPARED = 512

#: Nearest nodes that a query keeps in view: more find more and cost more.
IN_VIEW = 256

CANDIDATES = "node long, near long, distance double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) that take part: see ``nearest_vectors``."""
    sound = (F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.select("vec_id", "embedding").where(sound).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (sizes.size if sizes else 0))


def matrix(vectors: pa.Array | pd.Series, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist() if isinstance(vectors, pa.Array) else vectors), dtype).reshape(len(vectors), -1)


def squared_distances(vectors: np.ndarray) -> np.ndarray:
    """All squared distances within each of several groups of vectors (group, row, component)."""
    centred = vectors - vectors.mean(axis=1, keepdims=True)
    squares = (centred * centred).sum(-1)
    return np.maximum(squares[:, :, None] + squares[:, None, :] - 2 * centred @ centred.transpose(0, 2, 1), 0)


def candidates(node: np.ndarray, near: np.ndarray, squares: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"node": pa.array(node, pa.int64()), "near": pa.array(near, pa.int64()),
                                       "distance": pa.array(np.sqrt(squares), pa.float64())})


def keep_nearest(found: DataFrame, group: str, other: str, n: int) -> DataFrame:
    """The ``n`` nearest rows of each ``group``, each ``other`` once."""
    others = [F.min("distance").alias("distance"), *(F.max(c).alias(c) for c in found.columns if c == "visited")]
    order = Window.partitionBy(group).orderBy("distance", other)
    return (found.repartition(group).groupBy(group, other).agg(*others)
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).drop("place"))


def first_graph(nodes: DataFrame, dtype: str, n_nodes: int) -> DataFrame:
    """Links between nodes that stand close together in one of several orders by random planes.

    Each plane lies midway between two vectors of the table. Nodes are sorted by
    the planes' sides, and each stretch of ``COMPARED`` rows is compared.
    """
    planes = max(1, math.ceil(math.log2(max(n_nodes, 2))))
    ends = nodes.orderBy(F.xxhash64("node"), "node").limit(2 * planes * ORDERS).toArrow()["vector"].combine_chunks()
    ends = matrix(ends, dtype).astype(float)
    ends = ends[np.arange(2 * planes * ORDERS) % len(ends)].reshape(2, ORDERS * planes, -1)
    normals, middles = ends[0] - ends[1], (ends[0] ** 2 - ends[1] ** 2).sum(-1) / 2

    @F.pandas_udf("array<long>")
    def sides(vectors: pd.Series) -> pd.Series:
        side = (matrix(vectors, dtype) @ normals.T > middles).reshape(-1, ORDERS, planes)
        return pd.Series(list(side @ (1 << np.arange(planes)[::-1])), dtype=object)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in stretches(batches, COMPARED):
            node = rows["node"].to_numpy()
            squares = squared_distances(matrix(rows["vector"].combine_chunks(), dtype)[None])[0].astype(float)
            squares[node[:, None] == node] = np.inf
            best = np.argsort(squares, axis=1, kind="stable")[:, :LINKS]
            found = np.take_along_axis(squares, best, 1)
            real = np.isfinite(found)
            yield candidates(np.repeat(node, real.sum(1)), node[best[real]], found[real])

    placed = nodes.select("node", "vector", F.posexplode(sides("vector")).alias("order", "side"))
    order = ["order", "side", F.xxhash64("node")]
    return keep_nearest(placed.repartitionByRange(*order).sortWithinPartitions(*order).select("node", "vector")
                        .mapInArrow(compare, CANDIDATES), "node", "near", LINKS)


def stretches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of a task in tables of ``size``; the last ones are joined to the stretch before, if there is one."""
    held, rest = None, None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rest = rows if rest is None else pa.concat_tables([rest, rows])
        while rest.num_rows >= size:
            if held is not None:
                yield held
            held, rest = rest.slice(0, size), rest.slice(size)
    last = [t for t in (held, rest) if t is not None and t.num_rows]
    if last:
        yield pa.concat_tables(last)


def both_ways(graph: DataFrame) -> DataFrame:
    """Links (node, near) of the graph and back again; back only from the nearest ``LINKS_BACK``, so that no node has more."""
    back = keep_nearest(graph, "near", "node", LINKS_BACK).select(F.col("near").alias("node"), F.col("node").alias("near"))
    return graph.select("node", "near").unionByName(back).distinct()


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, cut so that no group is divided."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rest = rows if rest is None else pa.concat_tables([rest, rows])
        keys = rest[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield rest.slice(0, cut)
            rest = rest.slice(cut)
    if rest is not None:
        yield rest


def introduce(graph: DataFrame, nodes: DataFrame, dtype: str) -> DataFrame:
    """One round: the neighbours of each node meet, and every node keeps its nearest."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "node"):
            host, guest, limit = (rows[c].to_numpy() for c in ("node", "near", "limit"))
            vectors = np.concatenate([matrix(c, dtype) for c in rows["vector"].chunks])
            first = np.flatnonzero(np.r_[True, host[1:] != host[:-1]])
            size = np.diff(np.r_[first, len(host)])
            for n in np.unique(size):
                for some in np.array_split(first[size == n], -(-int((size == n).sum()) * n * n // 2_000_000)):
                    row = some[:, None] + np.arange(n)
                    squares = squared_distances(vectors[row])
                    group, a, b = np.nonzero(squares < (limit[row] ** 2)[:, :, None])
                    other = a != b
                    group, a, b = group[other], a[other], b[other]
                    yield candidates(guest[row[group, a]], guest[row[group, b]], squares[group, a, b])

    limits = graph.groupBy("node").agg(F.when(F.count(F.lit(1)) == LINKS, F.max("distance")).otherwise(float("inf")).alias("limit"))
    guests = nodes.select("node", "vector").join(limits, "node").withColumnRenamed("node", "near")
    met = (both_ways(graph).join(guests, "near").select("node", "near", "limit", "vector")
           .repartition("node").sortWithinPartitions("node").mapInArrow(meet, CANDIDATES))
    return keep_nearest(graph.unionByName(met), "node", "near", LINKS)


def search(starts: DataFrame, graph: DataFrame, nodes: DataFrame, dtype: str, in_view: int) -> DataFrame:
    """For each node of ``starts`` the nearest nodes that a walk along the links finds: query, node, distance."""

    @F.pandas_udf("double")
    def distance(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(np.sqrt(((matrix(a, dtype).astype(float) - matrix(b, dtype)) ** 2).sum(1)))

    links = written(both_ways(graph).groupBy("node").agg(F.collect_list("near").alias("near")), "neighbours")
    queries = written(starts.join(nodes, "node").select(F.col("node").alias("query"), F.col("vector").alias("from")), "neighbours")
    view = queries.select("query", F.col("query").alias("node"), F.lit(0.0).alias("distance"), F.lit(False).alias("visited"))
    left = True
    while left:
        met = (view.where("NOT visited").select("query", "node").join(links, "node")
               .select("query", F.explode("near").alias("node")).distinct())
        known = view.withColumn("visited", F.lit(True))
        new = met.join(nodes, "node").join(queries, "query").select(
            "query", "node", distance("from", "vector").alias("distance"), F.lit(False).alias("visited"))
        view = written(keep_nearest(known.unionByName(new), "query", "node", in_view), "neighbours")
        left = bool(view.where("NOT visited").limit(1).count())
    return view.drop("visited")


def nearest_vectors(vectors: DataFrame, is_query, k: int = 10, in_view: int = IN_VIEW) -> DataFrame:
    """The ``k`` nearest other rows of ``vectors`` (vec_id, embedding) to each row that ``is_query`` (a condition on vec_id).

    Returns query_id, rank, vec_id and score, the Euclidean distance; ties go to
    the smaller id. Rows take no part if the id or the vector is null, if a
    component is null or not finite, if all are zero, or if the vector has
    another length than most. Of rows that share an id, the vector that sorts
    first counts. Equal vectors are all found. Further columns are ignored; a
    query without any other row gives no rows.
    """
    rows = written(usable_vectors(vectors), "neighbours")
    dtype = "<f8" if dict(rows.dtypes)["embedding"] == "array<double>" else "<f4"

    @F.pandas_udf("binary")
    def packed(embeddings: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(e, dtype).tobytes() for e in embeddings], dtype=object)

    # Of each set of equal vectors, as many ids as one answer can hold beside the query's own.
    nth = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    copies = (rows.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("embedding")
              .agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids")))
    copies = written(copies.withColumn("vector", packed("embedding")), "neighbours")
    nodes = copies.select("node", "vector")

    n_nodes = nodes.count()
    graph = written(first_graph(nodes, dtype, n_nodes), "neighbours") if n_nodes else rows.sparkSession.createDataFrame([], CANDIDATES)
    for _ in range(ROUNDS if n_nodes > COMPARED else 0):
        graph = written(introduce(graph, nodes, dtype), "neighbours")

    asked = written(rows.where(is_query).join(copies.select("embedding", "node"), "embedding")
                    .select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")), "neighbours")
    found = search(asked.select(F.col("query").alias("node")).distinct(), graph, nodes, dtype, max(in_view, k + 1))
    nearest = keep_nearest(found, "query", "node", k + 1).join(copies.select("node", "ids"), "node")
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asked.join(nearest, "query").select("query_id", F.explode("ids").alias("vec_id"), F.col("distance").alias("score"))
            .where("vec_id <> query_id").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    return nearest_vectors(read_corpus(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)
