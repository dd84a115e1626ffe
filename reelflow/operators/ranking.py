"""Dense numbering of rows in a total order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def global_rank(df: DataFrame, order: list, rank_col: str = "rank") -> DataFrame:
    """Number all rows of ``df`` 1..N in ``order``.

    The rows are range-sorted (so even one huge group is spread over several
    tasks) and tagged with ``monotonically_increasing_id`` (partition index in
    the high bits, position in the low bits). The sorted data is checkpointed
    so every pass sees the same partitions, and a table with one row per
    partition turns local positions into global ranks.
    """
    tagged = (df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright("_rid", _LOW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                            .alias("_offset"))
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    ranked = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return ranked.select((F.col("_offset") + local + 1).alias(rank_col), *df.columns)


def rank_within(df: DataFrame, keys: list[str], order: list, rank_col: str) -> DataFrame:
    """0-based position of each row inside its ``keys`` group in ``order``.

    Uses one global numbering over (keys, order) and subtracts each group's
    first number, so a group of any size is numbered by many tasks.
    """
    ranked = global_rank(df, [F.asc(k) for k in keys] + list(order), "_g")
    first = ranked.groupBy(*keys).agg(F.min("_g").alias("_g0"))
    return (ranked.join(first, keys)
            .select(*df.columns, (F.col("_g") - F.col("_g0")).cast("int").alias(rank_col)))
