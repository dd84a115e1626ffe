"""A short-circuit cascade of quality rules.

Each rule either rejects a text or passes it on. A sample shows what a rule
costs and how much it rejects; the rules then run in the order of rejections
per second, and a text leaves at the first rule that rejects it. The order
decides only the time and the rule that is named, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.corpus import read_corpus
from reelflow.llm.text_measures import TextMeasures

#: Documents on which the rules are timed.
SAMPLED_DOCUMENTS = 1_000


class Rule(NamedTuple):
    name: str
    rejects: Callable[[TextMeasures], bool]


#: Texts that are too short, repeat themselves, or are not prose.
PROSE_RULES = (
    Rule("few_words", lambda t: t.n_words < 20),
    Rule("repeated_passages", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("exclamations", lambda t: 3 * t.text.count("!") > t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("one_word", lambda t: 10 * t.top_word_count > 3 * t.n_words),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words),
)


def cheapest_first(docs: DataFrame, rules: tuple[Rule, ...] = PROSE_RULES,
                   sampled: int = SAMPLED_DOCUMENTS) -> tuple[Rule, ...]:
    """``rules`` by rejections per second, measured one by one on about ``sampled`` documents."""
    total = docs.count()
    if not total:
        return rules

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = sum(rule.rejects(TextMeasures(text)) for text in frame["text"])
                yield pd.DataFrame({"rule": [i], "rejected": [rejected], "seconds": [time.perf_counter() - began]})

    sample = docs.select("text").sample(min(1.0, sampled / total), seed=11)
    seen = (sample.mapInPandas(measure, "rule int, rejected long, seconds double")
            .groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("rate")).collect())
    rate = {r.rule: r.rate or 0.0 for r in seen}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: (-rate.get(i, 0.0), i)))


def rejected_by(text: Column, rules: tuple[Rule, ...]) -> Column:
    """Name of the first of ``rules`` that rejects the text, null for a text that passes all."""

    @F.pandas_udf("string")
    def first(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            measured = map(TextMeasures, texts)
            yield pd.Series([next((r.name for r in rules if r.rejects(t)), None) for t in measured], dtype=object)

    return first(text)


def judge(docs: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the measures of the text and the cascade's verdict.

    Null and empty texts have no words and are rejected. Repeated rows and null
    ids are judged like any other; further columns are ignored. ``base_failed``
    marks texts under 20 words or with over 30 % of words in repeated passages.
    """
    rules = rules or cheapest_first(docs)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @F.pandas_udf(", ".join(f"{c} long" for c in columns) + ", rejected_by string")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for t in map(TextMeasures, texts):
                name = next((r.name for r in rules if r.rejects(t)), None)
                rows.append((*(getattr(t, c) for c in columns), name))
            yield pd.DataFrame(rows, columns=[*columns, "rejected_by"])

    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (docs.select("doc_id", measure("text").alias("m")).select("doc_id", "m.*")
            .withColumn("base_failed", failed).withColumn("kept", F.col("rejected_by").isNull() & ~failed))


def keep_prose(docs: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with all their columns."""
    return docs.where(rejected_by(F.col("text"), rules or cheapest_first(docs)).isNull())


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdicts of all documents under the rules for prose."""
    return judge(read_corpus(spark, base_dir, "documents"))
