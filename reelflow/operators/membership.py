"""A filter that drops most rows whose key nobody wants, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the filter: what every task receives is at most one small row for each.
FILTER_WORDS = 1 << 20


def _word_and_bit(key: Column, words: int) -> tuple[Column, Column]:
    h = F.xxhash64(key)
    nth = F.pmod(F.shiftright(h, 40), F.lit(64)).cast("int")
    return F.pmod(h, F.lit(words)).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), nth)


def probably_among(rows: DataFrame, key: Column, wanted: DataFrame, words: int = FILTER_WORDS) -> DataFrame:
    """The rows whose ``key`` is in the only column of ``wanted``, and a few others.

    A Bloom filter with one hash: every wanted key sets one bit. No wanted row is
    ever lost; with n wanted keys about n in 64 * ``words`` of the others stay.
    The filter is broadcast; its size is bounded by ``words``, whatever the
    number of keys. Null keys are dropped.
    """
    word, bit = _word_and_bit(F.col(wanted.columns[0]), words)
    bits = (wanted.where(F.col(wanted.columns[0]).isNotNull()).select(word.alias("_word"), bit.alias("_bit"))
            .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    word, bit = _word_and_bit(key, words)
    kept = rows.withColumn("_word", F.when(key.isNotNull(), word)).withColumn("_bit", bit)
    return (kept.join(F.broadcast(bits), "_word").where(F.col("_bits").bitwiseAND(F.col("_bit")) != 0)
            .select(*rows.columns))
