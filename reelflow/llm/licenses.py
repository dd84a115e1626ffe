"""License mentions in documents, found by ordered signature rules.

A rule is a regular expression over the words of a text, a keyword without
which it can't match, a label and a priority. Only texts that hold a rule's
keyword are searched with it. Where matches overlap, one that lies within a
match of the same or a better priority is dropped, so that "GNU Lesser General
Public License version 3" isn't reported as the plain GPL too.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import license_signatures as signatures
from reelflow.llm.corpus import read_corpus


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int


#: Phrases that are reported wherever they stand.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: How a text states its license; {} stands for the name.
STATED = ("(?:spdx license identifier|(?:licensed|released|distributed|published|available|provided|offered|shared) under"
          "|subject to|governed by|covered by) (?:either )?(?:the |an? )?(?:terms (?:and conditions )?of )?(?:the |an? )?{}(?: licen[sc]e)?")
NAMED = "{} licen[sc]e"
VERSION = "(?:version |ver |v ?)?"


def signature_rules() -> tuple[Rule, ...]:
    """The signatures as rules: statements and sentences of the texts first, then full names, then abbreviations.

    A longer form never has a worse priority than a shorter one that it can
    hold, or both would be reported.
    """
    forms = [(signatures.SENTENCES, "{}", 0), (signatures.ADDRESSES, "{}", 0), (signatures.NAMES, STATED, 0),
             (signatures.ABBREVIATIONS, STATED, 0), (signatures.WORDS, STATED, 0), (signatures.NAMES, "{}", 1),
             (signatures.ABBREVIATIONS, NAMED, 1), (signatures.WORDS, NAMED, 1), (signatures.ABBREVIATIONS, "{}", 2)]
    return tuple(Rule(label, keyword, form.replace("{}", f"(?:{pattern.replace('#', VERSION)})"), priority)
                 for table, form, priority in forms for label, keyword, pattern in table)


#: What a match of each priority is worth.
CONFIDENCE = (1.0, 0.8, 0.6)

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case, each with one space before it and one after the last."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, _NOT_WORD, " ")), F.lit(" "))


def _spans(words: Column, pattern: Column) -> Column:
    """First and last word of every match of ``pattern`` in spaced words, from 0."""
    marked = F.regexp_replace(words, F.concat(F.lit(" ("), pattern, F.lit(")(?= )")), F.lit(" \u0001$1\u0002"))
    each = F.split(F.trim(marked), " ")
    places = lambda found: F.filter(F.transform(each, lambda w, i: F.when(found(w), i)), lambda i: i.isNotNull())
    return F.arrays_zip(places(lambda w: w.startswith("\u0001")).alias("first"), places(lambda w: w.endswith("\u0002")).alias("last"))


def find_licenses(docs: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the licenses that the text names.

    ``n_base`` counts the places of the base phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word at which one starts (null
    without any). ``labels`` adds what the signature rules leave after
    suppression; ``score`` is the confidence of the surest finding, 0 without
    any. A null text is an empty one; repeated rows and null ids are treated
    like any other; further columns are ignored.
    """
    rules = signature_rules() if rules is None else rules
    table = F.array(*(F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
                               F.lit(r.pattern).alias("pattern"), F.lit(r.priority).alias("priority")) for r in rules))
    phrases = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(phrase).alias("phrase"))
                        for phrase, label in BASE_PHRASES.items()))
    keywords = sorted({r.keyword for r in rules} | {"mit", "apache", "cc"})

    words = docs.select("doc_id", spaced_words(F.coalesce("text", F.lit(""))).alias("words"))
    each = F.split(F.trim("words"), " ")
    counted = words.select("doc_id", "words", F.when(F.trim("words") == "", 0).otherwise(F.size(each)).cast("long").alias("n_words"),
                           F.array_intersect(each, F.array(*map(F.lit, keywords))).alias("found"))

    any_found = F.size("found") > 0
    base = F.flatten(F.transform(
        F.filter(phrases, lambda p: F.contains(F.col("words"), F.concat(F.lit(" "), p["phrase"], F.lit(" ")))),
        lambda p: F.transform(_spans(F.col("words"), p["phrase"]), lambda s: F.struct(s["first"].alias("first"), p["label"].alias("label")))))
    able = F.filter(table, lambda r: F.array_contains("found", r["keyword"])
                    & F.rlike(F.col("words"), F.concat(F.lit(" (?:"), r["pattern"], F.lit(") "))))
    matches = F.flatten(F.transform(able, lambda r: F.transform(
        _spans(F.col("words"), r["pattern"]), lambda s: F.struct(
            s["first"].alias("first"), (-s["last"]).alias("minus_last"), r["priority"].alias("priority"), r["label"].alias("label")))))
    searched = counted.select("doc_id", "n_words", F.when(any_found, base).alias("base"),
                              F.when(any_found, F.array_sort(matches)).alias("matches"))

    # Matches come by their first word, the longest first: one lies within an earlier one if it ends no later.
    none = F.lit(-1)
    start = F.struct(none.alias("r0"), none.alias("r1"), none.alias("r2"), F.array().cast("array<string>").alias("labels"),
                     F.lit(len(CONFIDENCE)).alias("best"))

    def resolve(seen: Column, m: Column) -> Column:
        last, rank = -m["minus_last"], m["priority"]
        covered = F.greatest(seen["r0"], F.when(rank >= 1, seen["r1"]), F.when(rank >= 2, seen["r2"])) >= last
        reach = [F.when(~covered & (rank == i), last).otherwise(seen[f"r{i}"]).alias(f"r{i}") for i in range(3)]
        return F.struct(*reach, F.when(covered, seen["labels"]).otherwise(F.array_union(seen["labels"], F.array(m["label"]))).alias("labels"),
                        F.when(covered, seen["best"]).otherwise(F.least(seen["best"], rank)).alias("best"))

    resolved = F.when(F.size("matches") > 0, F.aggregate("matches", start, resolve))
    firsts = F.transform("base", lambda b: b["first"])
    base_labels = F.coalesce(F.array_sort(F.array_distinct(F.transform("base", lambda b: b["label"]))), F.array().cast("array<string>"))
    result = searched.withColumn("resolved", resolved).withColumn("base_found", base_labels)
    labels = F.array_union("base_found", F.coalesce("resolved.labels", F.array().cast("array<string>")))
    best = F.col("resolved.best")
    sure = F.when(F.size("base_found") > 0, CONFIDENCE[0]).when(F.col("resolved").isNull(), 0.0)
    for priority, confidence in enumerate(CONFIDENCE):
        sure = sure.when(best == priority, confidence)
    return result.select(
        "doc_id", "n_words", F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(firsts).cast("long").alias("first_word"), F.array_max(firsts).cast("long").alias("last_word"),
        F.array_join("base_found", ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
        sure.otherwise(0.0).alias("score"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License mentions in all documents."""
    return find_licenses(read_corpus(spark, base_dir, "documents"))
