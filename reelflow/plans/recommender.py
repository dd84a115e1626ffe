"""Model jobs: split, fit, evaluate, tune, and serve recommendations.

The served model is fitted on the training part of the current ratings, as
the service always has, and fitted once per job: every request and every user
is scored against the same saved factor tables.
"""

from __future__ import annotations

from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.genres import canonical_genre
from reelflow.operators import cleaning, model, recommend
from reelflow.session import job_dir
from reelflow.sources import versions
from reelflow.sources.tables import read_table


def current_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current rating of every (user, title) pair with a valid row."""
    return cleaning.clean_ratings(read_table(spark, base_dir, "ratings"),
                                  read_table(spark, base_dir, "movies"))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings tagged with their part of the 75/25 hash split."""
    return model.hash_split(current_ratings(spark, base_dir)) \
        .select("user_id", "movie_id", "rating", "split")


def split_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the training and test parts."""
    return model.split_sizes(model.hash_split(current_ratings(spark, base_dir)))


def load_model(spark: SparkSession, model_dir: str) -> ALSModel | None:
    """The model committed under ``model_dir`` by ``fit_or_load``, or None."""
    saved = versions.committed_paths(spark, model_dir).get(0)
    return ALSModel.load(saved) if saved is not None else None


def fit_or_load(triples: DataFrame, model_dir: str, **als_args) -> ALSModel:
    """Load the model saved at ``model_dir`` if a previous run finished it,
    otherwise fit and save it there. ``als_args`` are the settings of
    ``model.als_estimator`` (rank, max_iter, reg, seed, num_blocks, alpha,
    implicit); the estimator that holds them is saved beside the model."""
    spark = triples.sparkSession
    saved = load_model(spark, model_dir)
    if saved is not None:
        return saved
    estimator = model.als_estimator(**als_args)
    path = versions.fresh_path(model_dir, 0)
    estimator.fit(triples).write().save(path)
    estimator.write().save(f"{path}-settings")
    versions.record_commit(spark, model_dir, 0, path)
    return ALSModel.load(path)


def _model_triples(ratings: DataFrame, out: str) -> DataFrame:
    """Training triples; ratings whose ids the model can't take are written to ``<out>/unfit_ratings``."""
    triples, unfit = cleaning.rating_triples(ratings)
    versions.materialise(ratings.sparkSession, f"{out}/unfit_ratings", unfit)
    return triples


def _train_triples(split: DataFrame, out: str) -> DataFrame:
    return _model_triples(split.where(F.col("split") == "train"), out)


def als_train(spark: SparkSession, base_dir: str, out_dir: str | None = None, **als_args) -> DataFrame:
    """Fit ALS (rank 20, 15 iterations, regularisation 0.1, seed 12345) on the
    training part, save the model and publish both factor tables as
    ``side, id, features``."""
    out = out_dir or job_dir(spark, "als_train")
    split = model.hash_split(current_ratings(spark, base_dir))
    fitted = fit_or_load(_train_triples(split, out), f"{out}/model", **als_args)
    versions.materialise(spark, f"{out}/factors", model.factors_long(fitted))
    return versions.read_version(spark, f"{out}/factors", 0)


def als_offline_job(spark: SparkSession, base_dir: str, user_id: int | None = None,
                    out_dir: str | None = None, **als_args) -> DataFrame:
    """Validate, split 75/25, fit on the training part, report test RMSE, and
    write ten unseen titled recommendations for one user (by default the user
    with the most current ratings)."""
    out = out_dir or job_dir(spark, "als_offline")
    movies = read_table(spark, base_dir, "movies")
    split = model.hash_split(current_ratings(spark, base_dir))
    versions.materialise(spark, f"{out}/split", split)
    split = versions.read_version(spark, f"{out}/split", 0)
    fitted = fit_or_load(_train_triples(split, out), f"{out}/model", **als_args)
    users, items = model.factor_tables(fitted)
    test = split.where(F.col("split") == "test")
    sizes = model.split_sizes(split)
    err = model.rmse(test, users, items)
    report = (sizes.groupBy().pivot("split", ["train", "test"]).agg(F.first("n_rows"))
              .select(F.col("train").alias("n_train"), F.col("test").alias("n_test"))
              .join(err.select("n_scored", "rmse"), how="inner"))
    versions.materialise(spark, f"{out}/report", report)
    uid = user_id
    if uid is None:
        uid = int(split.groupBy("user_id").count()
                  .orderBy(F.desc("count"), F.asc("user_id")).first()["user_id"])
    one = users.where(F.col("id") == F.lit(int(uid)))
    recs = recommend.with_titles(recommend.recommend_unseen(one, items, split), movies)
    versions.materialise(spark, f"{out}/recommendations", recs)
    return versions.read_version(spark, f"{out}/report", 0)


TUNE_RANKS = (10, 20)
TUNE_REGS = (0.05, 0.1, 0.3)
TUNE_FITS = 3     # models fitted at the same time


def als_tune(spark: SparkSession, base_dir: str, ranks=TUNE_RANKS, regs=TUNE_REGS,
             out_dir: str | None = None, fits_at_once: int = TUNE_FITS) -> DataFrame:
    """Grid search of rank and regularisation on a validation slice of the
    training part (buckets 6000..7499); the test part is read only to score
    the chosen setting after refitting it on the whole training part. Up to
    ``fits_at_once`` settings are fitted side by side, so that a small fit's
    idle cores serve the others."""
    out = out_dir or job_dir(spark, "als_tune")
    current = model.with_bucket(current_ratings(spark, base_dir))
    versions.materialise(spark, f"{out}/bucketed", current)
    current = versions.read_version(spark, f"{out}/bucketed", 0)
    train = current.where(F.col("bucket") < model.TRAIN_BUCKETS)
    fit_part = train.where(F.col("bucket") < model.VALIDATION_FROM)
    val_part = train.where(F.col("bucket") >= model.VALIDATION_FROM)
    full_triples = _model_triples(train, out)
    fit_triples, _ = cleaning.rating_triples(fit_part)

    def validated(setting: tuple[int, float]) -> tuple[int, float, float | None]:
        rank, reg = setting
        users, items = model.factor_tables(model.fit_als(fit_triples, rank=rank, reg=reg))
        error = model.rmse(val_part, users, items).first()["rmse"]
        return int(rank), float(reg), None if error is None else float(error)

    with ThreadPool(fits_at_once) as threads:
        results = threads.map(inheritable_thread_target(spark)(validated), list(product(ranks, regs)))
    scored = [r for r in results if r[2] is not None]
    best = min(scored, key=lambda r: (r[2], r[0], r[1])) if scored else None
    test_rmse = None
    if best is not None:
        fitted = model.fit_als(full_triples, rank=best[0], reg=best[1])
        users, items = model.factor_tables(fitted)
        test = current.where(F.col("bucket") >= model.TRAIN_BUCKETS)
        test_rmse = model.rmse(test, users, items).first()["rmse"]
    rows = [(r, g, v, best is not None and (r, g) == best[:2],
             test_rmse if best is not None and (r, g) == best[:2] else None)
            for r, g, v in results]
    grid = spark.createDataFrame(
        rows, "rank int, reg double, val_rmse double, chosen boolean, test_rmse double")
    versions.materialise(spark, f"{out}/grid", grid)
    return versions.read_version(spark, f"{out}/grid", 0)


USER_REF_PATTERN = r"^[+-]?[0-9]+\z"


# Reference SQL (DuckDB dialect) for parse_requests over rec_requests, ratings, movies.
def _parse_requests_sql() -> str:
    from reelflow.functions.genres import GENRES
    genre_list = ", ".join(f"'{g}'" for g in GENRES)
    return f"""
WITH users AS (SELECT DISTINCT user_id FROM ({cleaning.CLEAN_RATINGS_SQL}) c),
g AS (SELECT UNNEST([{genre_list}]) AS genre),
r AS (SELECT request_id, genre AS graw,
             CASE WHEN REGEXP_MATCHES(user_ref, '^[+-]?[0-9]+$')
                  THEN TRY_CAST(user_ref AS INTEGER) END AS uid
      FROM rec_requests)
SELECT r.request_id, CAST(r.uid AS BIGINT) AS user_id, g.genre,
       CASE WHEN r.uid IS NULL THEN 'bad_user_ref' WHEN u.user_id IS NULL THEN 'unknown_user' END
         AS error,
       CASE WHEN r.graw IS NOT NULL AND TRIM(r.graw) <> '' AND g.genre IS NULL
            THEN 'unknown_genre' END AS genre_error
FROM r LEFT JOIN users u ON u.user_id = r.uid
       LEFT JOIN g ON LOWER(TRIM(r.graw)) = LOWER(g.genre)
"""


PARSE_REQUESTS_SQL = _parse_requests_sql()


def parse_requests(requests: DataFrame, current: DataFrame) -> DataFrame:
    """Validate form submissions: typed user text to a user id or an error,
    genre text to a canonical genre or a genre error."""
    ref = F.col("user_ref")
    well_formed = ref.isNotNull() & ref.rlike(USER_REF_PATTERN)
    parsed = F.when(well_formed, F.expr("try_cast(user_ref AS INT)")).cast("bigint")
    known = current.select(F.col("user_id").alias("_uid")).distinct() \
        .withColumn("_known", F.lit(True))
    req = requests.withColumn("_parsed", parsed)
    joined = req.join(known, F.col("_parsed") == F.col("_uid"), "left")
    genre_raw = F.col("genre")
    canon = canonical_genre(genre_raw)
    present = genre_raw.isNotNull() & (F.trim(genre_raw) != "")
    return joined.select(
        "request_id",
        F.col("_parsed").alias("user_id"),
        canon.alias("genre"),
        F.when(F.col("_parsed").isNull(), "bad_user_ref")
        .when(F.col("_known").isNull(), "unknown_user").alias("error"),
        F.when(present & canon.isNull(), "unknown_genre").alias("genre_error"))


def parse_requests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommendation form submissions parsed into user ids, genres and errors."""
    return parse_requests(read_table(spark, base_dir, "rec_requests"), current_ratings(spark, base_dir))


ANSWER_SCHEMA = ["request_id", "rank", "movie_id", "title", "score", "error"]


def answer_requests(parsed: DataFrame, users: DataFrame, items: DataFrame, rated: DataFrame,
                    movies: DataFrame, k: int = 10) -> DataFrame:
    """Ranked unseen titles for every answerable parsed request; one error row
    for each other request. Requests with the same (user, genre) share one
    scored query, so double submissions get identical lists."""
    ok = parsed.where(F.col("error").isNull())
    gidx = recommend.genre_index(F.col("genre"))
    qid = F.col("user_id") * 32 + F.coalesce(gidx + 1, F.lit(0))
    with_f = ok.join(users.select(F.col("id").alias("user_id"), "features"), "user_id", "left")
    queries = (with_f.where(F.col("features").isNotNull())
               .select(qid.alias("qid"), "user_id", "genre", "features")
               .dropDuplicates(["qid"]))
    best = recommend.recommend_for_requests(queries, items, rated, movies, k)
    titled = best.join(movies.select(F.col("movie_id").alias("cid"), "title"), "cid")
    answered = (ok.withColumn("qid", qid).join(titled, "qid")
                .select("request_id", "rank", F.col("cid").alias("movie_id"), "title", "score",
                        F.lit(None).cast("string").alias("error")))
    errors = (parsed.join(with_f.where(F.col("features").isNull()).select("request_id")
                          .withColumn("_nf", F.lit("no_factors")), "request_id", "left")
              .where(F.col("error").isNotNull() | F.col("_nf").isNotNull())
              .select("request_id", F.lit(None).cast("int").alias("rank"),
                      F.lit(None).cast("bigint").alias("movie_id"),
                      F.lit(None).cast("string").alias("title"),
                      F.lit(None).cast("double").alias("score"),
                      F.coalesce("error", "_nf").alias("error")))
    return answered.unionByName(errors)


def request_replies(answers: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per request its text reply and the ids that it names, in rank order, or its error.

    A request with nothing left to recommend is answered by the heading alone.
    """
    failed = answers.where(F.col("error").isNotNull()).select("request_id", "error")
    listed = (answers.where(F.col("error").isNull()).groupBy("request_id")
              .agg(F.sort_array(F.collect_list(F.struct("rank", "movie_id", "title"))).alias("_l")))
    rows = parsed.select("request_id", "user_id").join(failed, "request_id", "left").join(listed, "request_id", "left")
    heading = F.format_string(recommend.REPORT_HEADING, F.col("user_id").cast("string"))
    titles = F.coalesce(F.array_join(F.transform("_l", lambda s: s["title"]), "\n"), F.lit(""))
    ids = F.coalesce(F.transform("_l", lambda s: s["movie_id"]), F.array().cast("array<bigint>"))
    answered = F.col("error").isNull()
    return rows.select("request_id", F.when(answered, F.concat(heading, F.lit("\n"), titles)).alias("reply"),
                       F.when(answered, ids).alias("movie_ids"), "error")


def recommend_requests_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, **als_args) -> DataFrame:
    """Answer every recommendation request from one model fitted once on the
    training part; publish the answers and the text replies."""
    out = out_dir or job_dir(spark, "recommend_requests")
    movies = read_table(spark, base_dir, "movies")
    current = current_ratings(spark, base_dir)
    versions.materialise(spark, f"{out}/split", model.hash_split(current))
    split = versions.read_version(spark, f"{out}/split", 0)
    fitted = fit_or_load(_train_triples(split, out), f"{out}/model", **als_args)
    users, items = model.factor_tables(fitted)
    parsed = parse_requests(read_table(spark, base_dir, "rec_requests"), split)
    versions.materialise(spark, f"{out}/parsed", parsed)
    parsed = versions.read_version(spark, f"{out}/parsed", 0)
    answers = answer_requests(parsed, users, items, split, movies)
    versions.materialise(spark, f"{out}/answers", answers)
    answers = versions.read_version(spark, f"{out}/answers", 0)
    versions.materialise(spark, f"{out}/replies", request_replies(answers, parsed))
    return answers.select(*ANSWER_SCHEMA)


def recommend_requests_replies(spark: SparkSession, base_dir: str, out_dir: str | None = None, **als_args) -> DataFrame:
    """The text reply to every recommendation request, as the serving job writes it."""
    out = out_dir or job_dir(spark, "recommend_requests")
    recommend_requests_job(spark, base_dir, out, **als_args)
    return versions.read_version(spark, f"{out}/replies", 0)


def recommend_new_users(spark: SparkSession, base_dir: str, out_dir: str | None = None, **als_args) -> DataFrame:
    """Merge incoming ratings, refit on every merged current rating, and
    recommend ten unseen titles to each user first seen in the incoming data."""
    out = out_dir or job_dir(spark, "recommend_new_users")
    movies = read_table(spark, base_dir, "movies")
    base = read_table(spark, base_dir, "ratings")
    merged = cleaning.merge_ratings(base, read_table(spark, base_dir, "incoming_ratings"), movies)
    versions.materialise(spark, f"{out}/merged", merged)
    merged = versions.read_version(spark, f"{out}/merged", 0)
    fitted = fit_or_load(_model_triples(merged, out), f"{out}/model", **als_args)
    users, items = model.factor_tables(fitted)
    old = cleaning.valid_ratings(base, movies).select("user_id").distinct()
    new_users = merged.select("user_id").distinct().join(old, "user_id", "left_anti")
    new_factors = users.join(new_users.select(F.col("user_id").alias("id")), "id", "left_semi")
    recs = recommend.recommend_unseen(new_factors, items, merged)
    versions.materialise(spark, f"{out}/recommendations", recs)
    return versions.read_version(spark, f"{out}/recommendations", 0)


def update_user_factors(spark: SparkSession, base_dir: str, item_factors: DataFrame, user_factors: DataFrame | None = None,
                        out_dir: str | None = None, reg: float = model.ALS_REG) -> DataFrame:
    """Bring the factors of users with newly delivered ratings up to date without a new fit.

    ``item_factors`` are those of a saved model and stay as they are. Returns
    one row per updated user: ``id, is_new, n_ratings, features``. Where the
    model's ``user_factors`` are given, ``<out>/users`` is written as the table to
    serve from: theirs, with the updated users' replaced.
    """
    out = out_dir or job_dir(spark, "update_user_factors")
    movies, base = read_table(spark, base_dir, "movies"), read_table(spark, base_dir, "ratings")
    merged = versions.materialise(spark, f"{out}/merged", cleaning.merge_ratings(
        base, read_table(spark, base_dir, "incoming_ratings"), movies))
    changed = merged.where(F.col("origin") == "incoming").select("user_id").distinct()
    known = cleaning.valid_ratings(base, movies).select(F.col("user_id").alias("id"), F.lit(False).alias("is_new")).distinct()
    fitted = model.fit_users(merged.join(changed, "user_id", "left_semi"), item_factors, reg)
    updated = versions.materialise(spark, f"{out}/updated", fitted.join(known, "id", "left").select(
        "id", F.coalesce("is_new", F.lit(True)).alias("is_new"), "n_ratings", "features"))
    if user_factors is not None:
        as_stored = F.col("features").cast(user_factors.schema["features"].dataType).alias("features")
        versions.materialise(spark, f"{out}/users", user_factors.select("id", "features").join(updated, "id", "left_anti")
                             .unionByName(updated.select("id", as_stored)))
    return updated


def publish_recommendation_lists(spark: SparkSession, user_factors: DataFrame,
                                 item_factors: DataFrame, out_dir: str, k: int = 10,
                                 n_slices: int = 4) -> DataFrame:
    """Write every user's top-k list as ``user_id, recs``, slice by slice.

    Users are split into ``n_slices`` hash slices that together cover every
    user; each finished slice is recorded, so a stopped run resumes with the
    first unfinished slice and never writes a user twice.
    """
    root = f"{out_dir}/lists"
    finished = versions.committed_paths(spark, root)
    slice_of = F.pmod(F.xxhash64("id"), F.lit(n_slices))
    for s in range(n_slices):
        if s in finished:
            continue
        part = user_factors.where(slice_of == s)
        lists = recommend.recommendation_lists(recommend.recommend_top_k(part, item_factors, k))
        versions.commit_version(spark, root, s, lists)
    return spark.read.parquet(*versions.committed_paths(spark, root).values())


def recommend_pipeline(spark: SparkSession, base_dir: str, user_id: int | None = None,
                       out_dir: str | None = None, **als_args) -> DataFrame:
    """The whole product for one user: load and validate, split, fit on the
    75 % training part, pick ten unseen titles by score and render the reply.

    The model is saved under the run folder and reused on a rerun. With no
    user given, the user with the most current ratings is served.
    """
    out = out_dir or job_dir(spark, "recommend_pipeline")
    movies = read_table(spark, base_dir, "movies")
    versions.materialise(spark, f"{out}/split", model.hash_split(current_ratings(spark, base_dir)))
    split = versions.read_version(spark, f"{out}/split", 0)
    fitted = fit_or_load(_train_triples(split, out), f"{out}/model", **als_args)
    users, items = model.factor_tables(fitted)
    uid = user_id
    if uid is None:
        uid = int(split.groupBy("user_id").count()
                  .orderBy(F.desc("count"), F.asc("user_id")).first()["user_id"])
    one = users.where(F.col("id") == F.lit(int(uid)))
    titled = recommend.with_titles(recommend.recommend_unseen(one, items, split), movies)
    versions.materialise(spark, f"{out}/reply", recommend.recommendation_report(titled))
    return versions.read_version(spark, f"{out}/reply", 0)


def publish_recommendations_job(spark: SparkSession, base_dir: str, genre: str | None = None,
                                out_dir: str | None = None, **als_args) -> DataFrame:
    """Store ten unseen titles for every user and ten similar titles for every
    title, from one model of the training part; with ``genre``, only titles of
    that genre are listed."""
    out = out_dir or job_dir(spark, "publish_recommendations")
    movies = read_table(spark, base_dir, "movies")
    split = versions.materialise(spark, f"{out}/split", model.hash_split(current_ratings(spark, base_dir)))
    users, items = model.factor_tables(fit_or_load(_train_triples(split, out), f"{out}/model", **als_args))
    listed = items if genre is None else recommend.titles_of_genre(items, movies, genre)
    unseen = recommend.recommend_unseen(users, listed, split)
    similar = recommend.similar_movies(items, candidates=listed)
    titles = movies.select("movie_id", "title")

    def table(kind: str, lists: DataFrame) -> DataFrame:
        titled = lists.join(titles, "movie_id").select(F.lit(kind).alias("kind"), "id", "rank", "movie_id", "title", "score")
        return versions.materialise(spark, f"{out}/{kind}_lists", titled)

    return table("user", unseen.withColumnRenamed("user_id", "id")).unionByName(
        table("title", similar.select(F.col("movie_id").alias("id"), "rank", F.col("similar_id").alias("movie_id"),
                                      F.col("cosine").alias("score"))))


def incoming_accuracy_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, **als_args) -> DataFrame:
    """How well a model of the whole rating log predicts each later delivery.

    Per batch: its rows, its valid ratings, those whose user and title the
    model knows, and the error of the model and of the log's mean on these.
    """
    out = out_dir or job_dir(spark, "incoming_accuracy")
    movies, incoming = read_table(spark, base_dir, "movies"), read_table(spark, base_dir, "incoming_ratings")
    current = versions.materialise(spark, f"{out}/current", current_ratings(spark, base_dir))
    users, items = model.factor_tables(fit_or_load(_model_triples(current, out), f"{out}/model", **als_args))
    mean = F.lit(current.agg(F.avg("rating")).first()[0]).cast("double")
    rated = cleaning.reduce_current(cleaning.valid_ratings(incoming, movies), keys=("batch_no", "user_id", "movie_id"))
    scored = model.score_pairs(rated, users, items, how="left")
    error = F.col("prediction") - F.col("rating")
    mean_error = F.when(F.col("prediction").isNotNull(), mean - F.col("rating"))
    accuracy = scored.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count("prediction").alias("n_scored"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.sqrt(F.avg(mean_error * mean_error)).alias("mean_rmse"))
    report = incoming.groupBy("batch_no").agg(F.count(F.lit(1)).alias("n_rows")).join(accuracy, "batch_no", "left")
    return versions.materialise(spark, f"{out}/report", report.select(
        "batch_no", "n_rows", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_ratings", "n_scored")), "rmse", "mean_rmse"))


LIKED_ABOVE = 4.0


def ranking_quality_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, **als_args) -> DataFrame:
    """Do ten recommended titles hold what users later liked, and does the model
    beat a list of the most rated titles? One row per method.

    Judged are users with a training rating who rated a title above 4 in the test part.
    """
    out = out_dir or job_dir(spark, "ranking_quality")
    split = versions.materialise(spark, f"{out}/split", model.hash_split(current_ratings(spark, base_dir)))
    train = split.where(F.col("split") == "train")
    users, items = model.factor_tables(fit_or_load(_train_triples(split, out), f"{out}/model", **als_args))
    liked = (split.where((F.col("split") == "test") & (F.col("rating") > LIKED_ABOVE)).select("user_id", "movie_id")
             .join(train.select("user_id"), "user_id", "left_semi"))
    liked = versions.materialise(spark, f"{out}/liked", liked)
    judged = liked.select(F.col("user_id").alias("id")).distinct()
    # One factor each, 1 for a user and the number of ratings for a title, ranks by popularity.
    popular = train.groupBy(F.col("movie_id").alias("id")).agg(F.array(F.count(F.lit(1)).cast("double")).alias("features"))
    n_titles = popular.count()

    def row(method: str, of: DataFrame, titles: DataFrame) -> DataFrame:
        lists = versions.materialise(spark, f"{out}/{method}_lists", recommend.recommend_unseen(of, titles, train))
        return model.list_quality(lists, liked, n_titles).select(F.lit(method).alias("method"), "*")

    return row("model", users.join(judged, "id", "left_semi"), items).unionByName(
        row("most_rated", judged.withColumn("features", F.array(F.lit(1.0))), popular))
