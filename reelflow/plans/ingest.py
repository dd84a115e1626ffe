"""Bring ratings in: CSV exports into typed tables, newly submitted ratings into the store.

``import_csv`` writes the tables that every other job reads.

The store holds one current row per (user, movie) with the column ``origin``
('base' or 'incoming'). Incoming rows arrive in weekly batches; the job merges
every batch after the last one recorded, quarantines invalid incoming rows and
records the last merged batch, so a rerun resumes after it and merging the same
rows twice changes nothing. The store lies in buckets of users
(``sources.buckets``): a merge rewrites only those that received rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import cleaning
from reelflow.session import job_dir
from reelflow.sources import buckets, csv_io, versions
from reelflow.sources.tables import read_table, table_path, write_table

STORE_COLS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at", "origin"]
STORE_SCHEMA = ("user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, "
                "ingested_at timestamp_ntz, origin string")
OUTPUT_COLS = ["user_id", "movie_id", "rating", "rated_at", "origin"]


def upsert(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge current rows ``changes`` (same columns as the store) into ``store``.

    Both sides carry ``origin``; the winner per pair is the latest rated_at,
    then incoming over base, then the latest ingested_at, then the higher
    rating. The reduction is associative, so any grouping of batches gives the
    same store.
    """
    prio = F.when(F.col("origin") == "incoming", 1).otherwise(0).alias("_prio")
    both = store.select(*STORE_COLS).unionByName(changes.select(*STORE_COLS))
    merged = cleaning.reduce_current(both, prio)
    return merged.select("user_id", "movie_id", "rating", "rated_at", "ingested_at",
                         F.when(F.col("_prio") == 1, "incoming").otherwise("base").alias("origin"))


def current_incoming(incoming: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid incoming rows reduced to one per pair, tagged as incoming."""
    rows = cleaning.valid_ratings(incoming.select(*cleaning.RATING_COLS), movies)
    return cleaning.reduce_current(rows).withColumn("origin", F.lit("incoming"))


def base_store(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return cleaning.clean_ratings(ratings, movies).withColumn("origin", F.lit("base"))


#: Ratings in a bucket of the store, about, when it is first written.
BUCKET_ROWS = 1_000_000


def merge_incoming(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Bring the store up to date with every incoming batch not yet merged.

    Layout under ``out_dir``: ``store`` (buckets of users) and ``quarantine``
    are versioned tables (see ``sources.versions``) whose version is the last
    merged batch_no; version 0 of the store is the base log.
    Returns the current store with the merge columns.
    """
    out = out_dir or job_dir(spark, "add_user_ratings")
    root = f"{out}/store"
    movies = read_table(spark, base_dir, "movies")
    incoming = read_table(spark, base_dir, "incoming_ratings")

    last = versions.last_version(spark, root)
    if last is None:
        ratings = read_table(spark, base_dir, "ratings")
        buckets.write(spark, root, 0, base_store(ratings, movies).select(*STORE_COLS), "user_id",
                      n_buckets=8 + ratings.count() // bucket_rows)
        last = 0

    pending = incoming.where(F.col("batch_no") > last)
    top = pending.agg(F.max("batch_no")).first()[0]
    if top is not None:
        bad = cleaning.annotate_ratings(pending, movies).where(F.col("reason").isNotNull())
        versions.commit_version(spark, f"{out}/quarantine", top, bad)
        buckets.merge(spark, root, top, current_incoming(pending, movies).select(*STORE_COLS), "user_id", upsert)
    return buckets.read(spark, root, STORE_SCHEMA).select(*OUTPUT_COLS)


def import_csv(spark: SparkSession, ratings_csv: str, movies_csv: str, out_dir: str) -> DataFrame:
    """Turn CSV exports of the rating log and the catalog into typed tables.

    Returns one row per file with its records, loaded and rejected ones. The
    tables `ratings` and `movies`, and `rejected` (file, text, path), lie in the
    folder that ``imported_tables`` names; other jobs take it as their
    ``base_dir``. A record that doesn't fit never stops the import. An import
    that has finished in ``out_dir`` is not repeated; one that was stopped
    parses no file again that it had parsed.
    """
    root = f"{out_dir}/tables"
    records = {
        name: versions.materialise(spark, f"{out_dir}/records/{name}", csv_io.read_records(spark, path, schema))
        for name, path, schema in (("ratings", ratings_csv, csv_io.RATINGS_CSV_SCHEMA),
                                   ("movies", movies_csv, csv_io.MOVIES_CSV_SCHEMA))}
    timeless = ~F.col("rated_at").between(csv_io.FIRST_SECOND, csv_io.LAST_SECOND)
    records["ratings"] = records["ratings"].withColumn("rejected", F.coalesce(
        "rejected", F.when(timeless, F.to_csv(F.struct(*csv_io.RATINGS_CSV_SCHEMA.names)))))

    if not versions.is_committed(spark, root, 0):
        folder = versions.fresh_path(root, 0)
        now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
        write_table(records["ratings"].where("rejected IS NULL")
                    .select("user_id", "movie_id", "rating", csv_io.epoch_seconds_ntz(F.col("rated_at")).alias("rated_at"),
                            now.alias("ingested_at")), table_path(folder, "ratings"))
        write_table(records["movies"].where("rejected IS NULL").select("movie_id", "title", "genres"),
                    table_path(folder, "movies"))
        bad = [r.where("rejected IS NOT NULL").select(F.lit(name).alias("file"), F.col("rejected").alias("text"), "path")
               for name, r in records.items()]
        write_table(bad[0].unionByName(bad[1]), table_path(folder, "rejected"))
        versions.record_commit(spark, root, 0, folder)

    folder = imported_tables(spark, out_dir)
    rejected = spark.read.parquet(table_path(folder, "rejected"))
    counts = [r.agg(F.lit(name).alias("file"), F.count(F.lit(1)).alias("n_records"))
              .join(read_table(spark, folder, name).agg(F.count(F.lit(1)).alias("n_loaded")))
              .join(rejected.where(F.col("file") == name).agg(F.count(F.lit(1)).alias("n_rejected")))
              for name, r in records.items()]
    return counts[0].unionByName(counts[1])


def imported_tables(spark: SparkSession, out_dir: str) -> str:
    """Folder of the tables that ``import_csv`` has written below ``out_dir``."""
    return versions.committed_paths(spark, f"{out_dir}/tables")[0]
