"""Laws of the jobs that fit ALS, checked on held-out data and on their outputs."""

from reelflow.operators import cleaning
from reelflow.plans import recommender
from reelflow.sources.tables import read_table


def _lists(rows, key):
    out = {}
    for r in rows:
        out.setdefault(getattr(r, key), []).append(r)
    for v in out.values():
        v.sort(key=lambda r: r.rank)
    return out


def _check_lists(lists, seen):
    for owner, rows in lists.items():
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        scores = [r.score for r in rows]
        assert scores == sorted(scores, reverse=True)
        movies = [r.movie_id for r in rows]
        assert len(set(movies)) == len(movies)
        assert not set(movies) & seen.get(owner, set())


def test_tuning_picks_one_setting_by_validation(spark, sf001, tmp_path):
    grid = recommender.als_tune(spark, sf001, out_dir=str(tmp_path / "tune")).collect()
    assert len(grid) == 6 and sum(r.chosen for r in grid) == 1
    best = min(grid, key=lambda r: (r.val_rmse, r.rank, r.reg))
    chosen = [r for r in grid if r.chosen][0]
    assert (chosen.rank, chosen.reg) == (best.rank, best.reg)
    assert chosen.test_rmse is not None and chosen.test_rmse <= 0.85
    assert all(r.test_rmse is None for r in grid if not r.chosen)


def test_request_answers_follow_the_serving_laws(spark, sf001, tmp_path):
    out = str(tmp_path / "serve")
    answers = recommender.recommend_requests_job(spark, sf001, out_dir=out)
    parsed = spark.read.parquet(f"{out}/parsed")
    reqs = read_table(spark, sf001, "rec_requests")
    assert answers.select("request_id").distinct().count() == reqs.count()
    errors = answers.where("error IS NOT NULL")
    assert errors.where("rank IS NOT NULL OR movie_id IS NOT NULL").count() == 0
    assert errors.groupBy("request_id").count().where("count > 1").count() == 0
    ok = answers.where("error IS NULL").join(parsed.select("request_id", "user_id", "genre"),
                                             "request_id")
    current = recommender.current_ratings(spark, sf001)
    seen = {}
    for r in current.select("user_id", "movie_id").collect():
        seen.setdefault(r.user_id, set()).add(r.movie_id)
    rows = ok.collect()
    by_req = _lists(rows, "request_id")
    user_of = {r.request_id: r.user_id for r in rows}
    _check_lists(by_req, {q: seen.get(u, set()) for q, u in user_of.items()})
    # Requests for the same user and genre get identical lists.
    genre_of = {r.request_id: r.genre for r in rows}
    by_query = {}
    for q, lst in by_req.items():
        key = (user_of[q], genre_of[q])
        got = [r.movie_id for r in lst]
        assert by_query.setdefault(key, got) == got
    catalog = {r.movie_id for r in read_table(spark, sf001, "movies").select("movie_id").collect()}
    assert {r.movie_id for r in rows} <= catalog
    replies = {r.request_id: r for r in recommender.recommend_requests_replies(spark, sf001, out).collect()}
    assert len(replies) == reqs.count()
    assert {q for q, r in replies.items() if r.error} == {r.request_id for r in errors.collect()}
    title_of = {r.movie_id: r.title for r in rows}
    for q, lst in by_req.items():
        ids = [r.movie_id for r in sorted(lst, key=lambda r: r.rank)]
        assert replies[q].movie_ids == ids
        heading = f"For user {user_of[q]} , we have recommended 10 new movies for you. "
        assert replies[q].reply == "\n".join([heading, *(title_of[i] for i in ids)])


def test_new_users_get_unseen_titles(spark, sf001, tmp_path):
    out = str(tmp_path / "new")
    recs = recommender.recommend_new_users(spark, sf001, out_dir=out)
    merged = spark.read.parquet(f"{out}/merged")
    movies = read_table(spark, sf001, "movies")
    base_users = {r.user_id for r in cleaning.valid_ratings(read_table(spark, sf001, "ratings"), movies)
                  .select("user_id").distinct().collect()}
    seen = {}
    for r in merged.select("user_id", "movie_id").collect():
        seen.setdefault(r.user_id, set()).add(r.movie_id)
    rows = recs.collect()
    assert rows and not {r.user_id for r in rows} & base_users
    _check_lists(_lists(rows, "user_id"), seen)
    new_users = {u for u in seen if u not in base_users}
    assert {r.user_id for r in rows} <= new_users
