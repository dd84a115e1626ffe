"""CSV exports of the rating log and the catalog: typed readers and writers.

Ratings CSV: header ``userId,movieId,rating,timestamp``; ``timestamp`` is whole
epoch seconds; empty fields are nulls. The reader checks every line against
the declared layout (four fields: integer, integer, number, integer) on the
JVM side; lines that do not fit are kept apart with their file and 1-based
line number instead of failing the job or turning into silent nulls.

Catalog CSV: RFC 4180 (fields with commas, quotes or edge blanks quoted,
quotes doubled), header ``movieId,title,genres``, empty genres as null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.session import distribute_package

RATINGS_HEADER = "userId,movieId,rating,timestamp"

# Declared layout of a ratings line: (field, pattern of a well-formed value, type).
RATINGS_FIELDS = (
    ("user_id", r"^-?[0-9]*$", "bigint"),
    ("movie_id", r"^-?[0-9]*$", "bigint"),
    ("rating", r"^$|^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$", "double"),
    ("rated_at", r"^-?[0-9]*$", "bigint"),
)

MOVIES_CSV_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])


#: The same layout under Spark's own CSV reader.
RATINGS_CSV_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])

# Epoch seconds of the years 1 to 9999; no timestamp holds others.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def epoch_seconds_ntz(seconds) -> F.Column:
    """Whole epoch seconds to a wall-clock TIMESTAMP_NTZ (UTC), independent of
    the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with ``file`` and 1-based ``line_no`` within the file.

    Each split's rows are contiguous in its task; a tiny per-split table
    (one row per split) gives each split's first line number in its file, so
    numbering needs no sort and no single-task window.
    """
    raw = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("blk"),
        F.monotonically_increasing_id().alias("_mid"))
    blocks = raw.groupBy("file", "blk").agg(F.min("_mid").alias("_first"),
                                           F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("file").orderBy("blk")
    offsets = blocks.select("file", "blk", "_first",
                            (F.sum("_n").over(w) - F.col("_n")).alias("_off"))
    return (raw.join(F.broadcast(offsets), ["file", "blk"])
            .select("file", (F.col("_off") + F.col("_mid") - F.col("_first") + 1).alias("line_no"),
                    "value"))


def read_ratings_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed rating rows and the quarantine of malformed lines.

    Returns ``(rows, bad)``: rows are ``user_id, movie_id, rating, rated_at``;
    bad lines are ``file, line_no, value``. Header lines are skipped.
    """
    lines = numbered_lines(spark, path).where(F.col("value") != RATINGS_HEADER)
    fields = F.split(F.col("value"), ",", -1)
    ok = F.size(fields) == len(RATINGS_FIELDS)
    for i, (name, pattern, kind) in enumerate(RATINGS_FIELDS):
        fits = (fields[i] == "") | fields[i].try_cast(kind).isNotNull()
        if name == "rated_at":
            fits = fits & F.coalesce(fields[i].try_cast(kind).between(FIRST_SECOND, LAST_SECOND), F.lit(True))
        ok = ok & F.coalesce(fields[i].rlike(pattern) & fits, F.lit(False))
    tagged = lines.withColumn("_ok", ok).withColumn("_f", fields)

    def typed(i: int, kind: str) -> F.Column:
        v = F.col("_f")[i]
        return v.try_cast(kind)

    rows = tagged.where("_ok").select(
        typed(0, "bigint").alias("user_id"), typed(1, "bigint").alias("movie_id"),
        typed(2, "double").alias("rating"),
        epoch_seconds_ntz(typed(3, "bigint")).alias("rated_at"))
    bad = tagged.where(~F.col("_ok")).select("file", "line_no", "value")
    return rows, bad


def joined_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Put the lines of each split together to records.

    ``part`` is 1 for a whole record, 0 for lines that end one begun in an
    earlier split and 2 for lines whose record the split doesn't end. ``header``
    marks the first record of a file.
    """
    split, inside, held, part, header = None, 0, [], 1, False

    def row(text: list[str], part: int) -> pd.DataFrame:
        return pd.DataFrame({"file": split[0], "block": split[1], "part": part, "header": header, "record": ["\n".join(text)]})

    for batch in batches:
        for key, lines in batch.groupby(["file", "block"], sort=False):
            if key != split:
                if held:
                    yield row(held, 2 if part else 0)
                split, inside, held = key, int(lines["inside"].iloc[0]), []
                part, header = 1 - inside, key[1] == 0
            text = lines["value"].to_numpy()
            after = (inside + lines["odd"].to_numpy().cumsum()) % 2
            ends = np.flatnonzero(after == 0)
            inside = int(after[-1])
            if not len(ends):
                held.extend(text)
                continue
            # The first end also closes what is held; records of one line need no joining.
            yield row([*held, *text[:ends[0] + 1]], part)
            header = False
            begins = ends[:-1] + 1
            records = text[begins]
            for i in np.flatnonzero(ends[1:] > begins):
                records[i] = "\n".join(text[begins[i]:ends[i + 1] + 1])
            if len(records):
                yield pd.DataFrame({"file": key[0], "block": key[1], "part": 1, "header": False, "record": records})
            held, part = list(text[ends[-1] + 1:]), 1
    if held:
        yield row(held, 2 if part else 0)


def record_texts(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text, without their headers: ``file, record``.

    A quoted field may hold line breaks, and any number of tasks may read one
    file. A first pass counts the quotes of each split, which tells whether the
    next one begins inside a quoted field. Where no field of a split holds a line
    break, its lines are its records. Any other split puts its own records
    together, and only the pieces of records that cross a border are shuffled.
    Records end with a line feed, with or without a carriage return. A quote
    between two other characters of a field is text, neither opens nor closes it.
    """
    distribute_package(spark)
    quotes = F.when(F.contains("value", F.lit('"')), F.length(F.regexp_replace("value", r'[^"]|(?<=[^",])"(?=[^",\r])', "")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.coalesce(quotes % 2, F.lit(0)).alias("odd"))
    before = Window.partitionBy("file").orderBy("block")
    splits = (lines.groupBy("file", "block").agg(F.sum("odd").alias("turns"))
              .select("file", "block", "turns", (F.sum("turns").over(before) % 2).alias("open"),
                      ((F.sum("turns").over(before) - F.col("turns")) % 2).alias("inside")))
    placed = lines.join(F.broadcast(splits), ["file", "block"])  # one row per split
    kind = "file string, block long, part int, header boolean, record string"
    # The first split of a file also holds its header.
    plain = F.expr("turns = 0 AND inside = 0 AND block > 0")
    single = placed.where(plain).select("file", F.lit(False).alias("header"), F.col("value").alias("record"))
    whole = placed.where(~plain).drop("open", "turns").mapInPandas(joined_lines, kind).where("part = 1")
    pieces = placed.where("open = 1 OR inside = 1").drop("open", "turns").mapInPandas(joined_lines, kind).where("part <> 1")
    place = Window.partitionBy("file").orderBy("block", "part")
    crossing = (pieces.withColumn("at", F.sum((F.col("part") == 2).cast("int")).over(place))
                .groupBy("file", "at").agg(F.max("header").alias("header"),
                                           F.array_sort(F.collect_list(F.struct("block", "part", "record"))).alias("pieces"))
                .select("file", "header", F.array_join("pieces.record", "\n").alias("record")))
    return single.unionByName(whole.select("file", "header", "record")).unionByName(crossing).where("NOT header").drop("header")


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every record of the CSV files at ``path`` as ``schema``, with ``rejected``
    and ``path``: the text of a record that doesn't fit, else null, and its file.

    A record fits if it has one field per column and every field is empty (null)
    or a value of its column's type. Empty lines are no records.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema) + ", rejected string"
    fields = F.from_csv("record", columns, {
        "columnNameOfCorruptRecord": "rejected", "mode": "PERMISSIVE", "quote": '"', "escape": '"', "multiLine": "true",
        "nullValue": "", "emptyValue": "", "maxCharsPerColumn": "-1",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return (record_texts(spark, path).withColumn("record", F.rtrim("record", F.lit("\r"))).where("record <> ''")
            .select(fields.alias("fields"), F.col("file").alias("path")).select("fields.*", "path"))


def write_ratings_csv(ratings: DataFrame, path: str) -> None:
    """Export ``user_id, movie_id, rating, rated_at`` as a ratings CSV; the
    timestamp is whole seconds since 1970-01-01 00:00:00 of the wall-clock time,
    whatever the session time zone."""
    t = F.col("rated_at")
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    secs = days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    (ratings.select(F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"),
                    F.col("rating"), secs.cast("bigint").alias("timestamp"))
     .write.mode("errorifexists").option("header", True).option("nullValue", "")
     .csv(path))


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalog from an RFC 4180 CSV; raises ValueError on a repeated movie_id."""
    movies = (spark.read.schema(MOVIES_CSV_SCHEMA)
              .option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", True).option("mode", "FAILFAST").option("nullValue", "").option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(path))
    repeated = movies.groupBy("movie_id").count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"movie_id {repeated[0]['movie_id']} appears more than once")
    return movies


def write_movies_csv(movies: DataFrame, path: str) -> None:
    """Export the catalog as RFC 4180 CSV (quotes doubled, edge blanks kept)."""
    (movies.select(F.col("movie_id").alias("movieId"), "title", "genres")
     .write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
     .option("quoteAll", False).option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
