"""Quality scores learnt from preference pairs.

A Bradley-Terry model gives every text a score such that a good text beats a
bad one with the logistic probability of their score difference. It is fitted
as a logistic regression, without intercept, on feature differences of pairs.
Features say how a text is written (``STYLE`` shares) and which words it uses
(shares of hashed words).
Scores alone rank; the cut between good and bad is the score quantile at the
share of bad texts among the labelled ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.corpus import held_out, read_corpus, written
from reelflow.llm.text_measures import TextMeasures
from reelflow.operators.membership import probably_among

#: Labelled rows of each class, at most, from which pairs are drawn, and pairs for each good one.
PAIRED_ROWS = 10_000
PAIRS_EACH = 4

#: Shares that describe the style of a text, and buckets into which its words are hashed.
STYLE = 16
WORD_BUCKETS = 512

#: Weight of the penalty on large feature weights. Features keep their scale, so a
#: word's weight, whose shares are small, costs more than that of a style share.
REGULARISATION = 1e-6

#: The score at the cut.
CUT_SCORE = 0.7


def text_features(text: str | None) -> np.ndarray:
    """How a text is written and the words that it uses, in shares that do not depend on its length."""
    t = TextMeasures(text)
    n, chars = max(t.n_words, 1), max(len(t.text), 1)
    per_byte = np.bincount(np.frombuffer(t.text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256) / chars
    style = [
        float(t.n_words == 0), min(t.n_words, 50) / 50, t.word_chars / n / 10, min(t.n_symbols / n, 1.0),
        min(t.text.count("!") / n, 1.0), min(t.text.count("|") / n, 1.0), min(t.text.count(".") / n, 1.0),
        min(t.text.count(",") / n, 1.0), per_byte[65:91].sum(), per_byte[97:123].sum(), per_byte[48:58].sum(),
        per_byte[128:].sum(), t.top_word_count / n, t.n_repeat_words / n, t.n_dup_lines / max(len(t.lines), 1),
        len(t.word_counts) / n,
    ]
    buckets = np.fromiter(map(crc32, map(bytes.lower, t.word_counts)), np.int64, len(t.word_counts)) % WORD_BUCKETS
    words = np.bincount(buckets, np.fromiter(t.word_counts.values(), float, len(buckets)), WORD_BUCKETS)
    # Rounded, so that equal shares differ by nothing: the fit scales up whatever difference there is.
    return np.round(np.concatenate([style, words / n]), 6)


class QualityModel(NamedTuple):
    weights: list[float]
    cut: float

    def score(self, text: Column) -> Column:
        """Score of a text between 0 and 1, ``CUT_SCORE`` or more for a good one."""
        weights, shift = np.array(self.weights), math.log(CUT_SCORE / (1 - CUT_SCORE)) - self.cut

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                latent = np.array([weights @ text_features(t) for t in texts], float)
                yield pd.Series(1 / (1 + np.exp(-np.clip(latent + shift, -30, 30))))

        return scored(text)


def fit_quality(docs: DataFrame, labels: DataFrame, paired_rows: int = PAIRED_ROWS) -> QualityModel:
    """Learn scores from ``labels`` (doc_id, quality: 1 good, 0 bad) of ``docs`` (doc_id, text).

    Rows with a null id or label teach nothing. Where only one class is
    labelled, all texts score alike and pass. At most ``paired_rows`` rows of
    each class, the first by a hash of their id, form pairs; the cut is taken
    over all labelled rows.
    """

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_features(t) for t in texts], dtype=object)

    # Texts are measured where they are read, and only if they may have a label.
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct()
    may_have = probably_among(docs.select("doc_id", "text"), F.col("doc_id").cast("long"), known.select(F.col("doc_id").cast("long")))
    rows = written(may_have.select("doc_id", features("text").alias("x")).join(known, "doc_id"), "quality")
    n = {r.quality: r["count"] for r in rows.groupBy("quality").count().collect()}
    if len(n) < 2:
        return QualityModel([0.0] * (STYLE + WORD_BUCKETS), 0.0)

    order = F.xxhash64("doc_id", F.lit(5))
    def numbered(quality: int) -> DataFrame:
        few = rows.where(F.col("quality") == quality).select("x", order.alias("o")).orderBy("o").limit(paired_rows)
        return few.select("x", (F.row_number().over(Window.orderBy("o")) - 1).alias("i"))

    bad = numbered(0).select(F.col("x").alias("bad"), F.col("i").alias("j"))
    n_bad = min(n[0], paired_rows)
    pairs = (numbered(1).withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(PAIRS_EACH - 1))))
             .withColumn("j", (F.col("i") * PAIRS_EACH + F.col("k")) % n_bad).join(bad, "j"))
    # Every other pair is turned round, so that both outcomes occur.
    label = (F.col("k") % 2).cast("double")
    sign = 2 * label - 1
    differences = pairs.select(label.alias("label"), array_to_vector(
        F.zip_with("x", "bad", lambda a, b: (a - b) * sign)).alias("features"))
    fitted = LogisticRegression(fitIntercept=False, regParam=REGULARISATION, maxIter=50, standardization=False).fit(differences)
    weights = [float(w) for w in fitted.coefficients]

    @F.pandas_udf("double")
    def latent(features: pd.Series) -> pd.Series:
        return pd.Series(np.stack(features) @ np.array(weights))

    share = n[0] / (n[0] + n[1])
    low, high = rows.select(latent("x").alias("s")).approxQuantile("s", [0.99 * share, min(1.0, 1.01 * share)], 1e-4)
    return QualityModel(weights, (low + high) / 2)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its score and class.

    Null and empty texts are scored as texts without words; repeated rows score
    alike; further columns are ignored.
    """
    return (docs.select("doc_id", model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int")))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that the model calls good, with all their columns."""
    return docs.where(model.score(F.col("text")) >= CUT_SCORE)


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents, learnt from the labels outside one fold in four, which is marked as held out."""
    docs, fold = read_corpus(spark, base_dir, "documents"), held_out(F.col("doc_id"), 4, 2)
    model = fit_quality(docs, read_corpus(spark, base_dir, "labels").where(~fold))
    return score_documents(docs, model).select("doc_id", fold.alias("held_out"), "score", "predicted")
