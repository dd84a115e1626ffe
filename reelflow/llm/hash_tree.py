"""Placement of documents on a tree of storage shards by weighted hash draws.

A document descends from the region over the rack to the shard. At each level
every child draws a number from the document's id and the child's own name, and
the highest draw for its weight wins. A child's draw depends on nothing else,
so a changed weight moves documents only into or out of the child that changed,
and within a subtree only where weights in it change. New shards that come as a
region of their own take documents into themselves and move no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.corpus import read_corpus

#: region -> rack -> shard number -> weight.
Tree = dict[str, dict[str, dict[int, float]]]

#: Parts into which the rows of a shard are divided while they are numbered.
NUMBERED_PARTS = 1_024


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> Tree:
    """Shards 0 to ``shards`` - 1 of equal weight, filled rack by rack and region by region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def _draw(key: Column, name: str, weight: float) -> Column:
    """Weighted draw: the highest of several wins with the probability of its share of their weights."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / F.lit(float(1 << 53))
    return F.lit(float(weight)) / -F.log(uniform)


def _winner(key: Column, children: dict[str, tuple[float, Column]]) -> Column:
    """The column of the child with the highest draw; children without weight take no part."""
    able = {name: child for name, child in children.items() if child[0] > 0}
    if len(able) == 1:
        return next(iter(able.values()))[1]
    draws = F.array(*(_draw(key, name, weight) for name, (weight, _) in able.items()))
    return F.element_at(F.array(*(column for _, column in able.values())),
                        F.array_position(draws, F.array_max(draws)).cast("int"))


def shard_of(key: Column, tree: Tree) -> Column:
    """Shard of a row by its ``key`` alone; rows with a null key share one shard."""
    regions = {}
    for region, racks in tree.items():
        within = {}
        for rack, shards in racks.items():
            leaves = {f"{region}/{rack}/{s}": (w, F.lit(s)) for s, w in shards.items()}
            if total := sum(w for w in shards.values()):
                within[f"{region}/{rack}"] = (total, _winner(key, leaves))
        if within:
            regions[region] = (sum(w for w, _ in within.values()), _winner(key, within))
    return _winner(key, regions)


def number_within(rows: DataFrame, group: str, order: list[str], name: str, parts: int = NUMBERED_PARTS) -> DataFrame:
    """``rows`` with their place in ``group``, from 0 without gaps, as column ``name``.

    A group is numbered in many parts by a hash of ``order``; each part starts
    where the parts before it end, which takes one small row per part.
    """
    split = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    sizes = split.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(group, "_part", (F.sum("_n").over(Window.partitionBy(group).orderBy("_part"))
                                           - F.col("_n")).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (split.withColumn("_place", place).join(starts, [group, "_part"])
            .withColumn(name, F.col("_start") + F.col("_place")).drop("_part", "_start", "_place"))


def place_documents(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its shard in ``tree`` and in ``grown``.

    Only the id decides. A null text has no bytes and the checksum 0; null ids
    share a shard; repeated rows share a shard and get a slot each; further
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    id_ = F.col("doc_id")
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(id_, tree).cast("int").alias("shard"), shard_of(id_, grown).cast("int").alias("grown_shard"))
    return number_within(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents on 16 shards in two regions, and where they stand once a 17th comes in its own region."""
    tree = even_tree(16)
    placed = place_documents(read_corpus(spark, base_dir, "documents"), tree, tree | {"added": {"rack": {16: 1.0}}})
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
