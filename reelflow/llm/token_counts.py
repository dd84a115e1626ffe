"""Tokens per document by a two-tier lookup that never shuffles a word.

The lengths of the corpus's most frequent words travel to every task as one
small table. A word outside it is encoded once per worker and then remembered
there. Counts are exact whatever the table holds; it only saves encoding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.corpus import read_corpus
from reelflow.llm.tokenizing import CACHED_LENGTH, CACHED_WORDS, TextEncoder, read_tokenizer, text_encoder, tokenizer_path

#: Documents read to find frequent words, and words in the table sent to every task.
SAMPLED_DOCUMENTS = 2_000
FREQUENT_WORDS = 20_000


def frequent_lengths(docs: DataFrame, tokenizer_json: str, sampled: int = SAMPLED_DOCUMENTS,
                     size: int = FREQUENT_WORDS) -> dict[str, int]:
    """Token counts of up to ``size`` frequent words, from about ``sampled`` documents."""
    total = docs.count()
    if not total:
        return {}
    sample = docs.select("text").sample(min(1.0, sampled / total), seed=7)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, seen = text_encoder(tokenizer_json), Counter()
        for frame in frames:
            for text in frame["text"].dropna():
                seen.update((encoder.words(text) or [""])[1:])
        if seen:
            yield pd.DataFrame(seen.most_common(size), columns=["word", "n"])

    top = (sample.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(size).select("word"))
    encoder = text_encoder(tokenizer_json)
    return {r.word: len(encoder.encode_word(" " + r.word)) for r in top.toLocalIterator()}


class _Lengths(dict):
    """Second tier: word -> token count, filled as words turn up."""

    def __init__(self, encoder: TextEncoder, frequent: dict[str, int]):
        super().__init__(frequent)
        self.encode_word, self.frequent = encoder.encode_word, frequent

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        n = len(self.encode_word(" " + word))
        if len(word) <= CACHED_LENGTH:
            self[word] = n
        return n


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): UTF-8 bytes, tokens, and whether they exceed ``limit``.

    A null text counts as empty: no bytes, no tokens. Repeated rows and null
    ids are counted like any other; further columns are ignored. The strings
    of special tokens inside a text count as the tokenizer treats them.
    """
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_lengths(docs, tokenizer_json))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = text_encoder(tokenizer_json)
        lengths = _Lengths(encoder, frequent.value)

        def count(text: str) -> int:
            words = encoder.words(text)
            if words is None:
                return len(encoder.encode_ids(text))
            return len(encoder.first[words[0]]) // 4 * bool(words[0]) + sum(map(lengths.__getitem__, words[1:]))

        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary, flagged over 512."""
    tokenizer = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    return count_tokens(read_corpus(spark, base_dir, "documents"), tokenizer)
