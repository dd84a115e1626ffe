"""From raw documents to packed training sequences.

Five stages run one after the other, each over all that the one before it kept:

1. drop documents that a model learnt from the labels calls bad,
2. drop documents that fail a rule for prose,
3. keep one document of every near-duplicate group,
4. drop documents that hold a benchmark item,
5. pack the tokens of the rest into sequences, sources mixed as they occur.

Every stage is a function of (spark, docs, base_dir). All but the last return
rows of documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.llm.corpus import read_corpus, written
from reelflow.llm.decontamination import without_items
from reelflow.llm.packing import pack
from reelflow.llm.preference import fit_quality, keep_good
from reelflow.llm.quality_rules import keep_prose
from reelflow.llm.simhash import keep_one_each
from reelflow.llm.tokenizing import read_tokenizer, tokenizer_path


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return keep_good(docs, fit_quality(docs, read_corpus(spark, base_dir, "labels")))


def prose_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return keep_prose(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return keep_one_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_items(docs, read_corpus(spark, base_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return pack(docs, read_tokenizer(tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("quality_scores", good_documents),
    ("quality_rules", prose_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark_items", clean_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents that pass every stage; each stage reads what the last has written."""
    docs = read_corpus(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
