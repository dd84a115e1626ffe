import csv
import random

import pytest

from reelflow.plans import ingest
from reelflow.sources import csv_io
from reelflow.sources.tables import read_table


def test_ratings_lines_typed_and_quarantined(spark, tmp_path):
    path = tmp_path / "r.csv"
    # made-up export with malformed lines for the test
    path.write_text("userId,movieId,rating,timestamp\n1,2,4,1600000000\n1,,3.5,\n"
                    "x,2,3,1\n3,4,5.0\n5,6,,0\n", encoding="utf-8")
    rows, bad = csv_io.read_ratings_csv(spark, str(path))
    got = sorted(rows.collect(), key=lambda r: (r.user_id, r.movie_id or 0))
    assert [(r.user_id, r.movie_id, r.rating) for r in got] == [(1, None, 3.5), (1, 2, 4.0), (5, 6, None)]
    assert str(got[1].rated_at) == "2020-09-13 12:26:40" and got[0].rated_at is None
    assert sorted((r.line_no, r.value) for r in bad.collect()) == [(4, "x,2,3,1"), (5, "3,4,5.0")]


def test_movies_csv_keeps_quotes_and_blanks(spark, tmp_path):
    movies = spark.createDataFrame(
        [(1, 'A "B", C (1999)', "Drama|War"), (2, "  padded  ", None), (3, "Amélie & co", "Comedy")],
        "movie_id bigint, title string, genres string")
    out = str(tmp_path / "m")
    csv_io.write_movies_csv(movies, out)
    back = sorted(tuple(r) for r in csv_io.read_movies_csv(spark, out).collect())
    assert back == sorted(tuple(r) for r in movies.collect())


def test_movies_csv_rejects_repeated_ids(spark, tmp_path):
    path = tmp_path / "m.csv"
    path.write_text('movieId,title,genres\n1,a,Drama\n1,b,War\n', encoding="utf-8")
    with pytest.raises(ValueError):
        csv_io.read_movies_csv(spark, str(path))


def test_ratings_csv_round_trip_ignores_session_time_zone(spark, tmp_path):
    import datetime as dt
    rows = [(1, 2, 4.0, dt.datetime(2024, 3, 10, 2, 30, 5, 999999)), (3, 4, None, None)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, "
                                     "rated_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        csv_io.write_ratings_csv(df, str(tmp_path / "r"))
        back, bad = csv_io.read_ratings_csv(spark, str(tmp_path / "r"))
        got = sorted(tuple(r) for r in back.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(1, 2, 4.0, dt.datetime(2024, 3, 10, 2, 30, 5)), (3, 4, None, None)]
    assert bad.count() == 0


def test_line_numbers_hold_across_file_splits(spark, tmp_path):
    # made-up export with a bad line every 37 lines, split into many small blocks
    lines = ["userId,movieId,rating,timestamp"]
    for i in range(1, 400):
        lines.append(f"bad line {i}" if i % 37 == 0 else f"{i},{i % 11},3.5,{1600000000 + i}")
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("\n".join(lines[:50]) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows, bad = csv_io.read_ratings_csv(spark, str(tmp_path))
        got_bad = sorted((r.file.rsplit("/", 1)[-1], r.line_no, r.value) for r in bad.collect())
        n_rows = rows.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted([("a.csv", i + 1, f"bad line {i}") for i in range(37, 400, 37)]
                  + [("b.csv", 38, "bad line 37")])
    assert got_bad == want
    assert n_rows == (399 - 10) + (49 - 1)


def test_import_keeps_records_that_do_not_fit_apart(spark, tmp_path):
    # made-up exports with malformed records for the test
    (tmp_path / "r.csv").write_text('userId,movieId,rating,timestamp\n1,2,4,1600000000\n"1","2",,\n"a\nb",2,3,1\n'
                                    "1,2,3.0,99999999999999999\n1,2\n", encoding="utf-8")
    (tmp_path / "m.csv").write_text('movieId,title,genres\n1,"two\nlines, ""quoted""",\nx,b,War\n2,c,Drama,\n', encoding="utf-8")
    out = str(tmp_path / "out")
    for _ in range(2):
        report = ingest.import_csv(spark, str(tmp_path / "r.csv"), str(tmp_path / "m.csv"), out)
        assert sorted(map(tuple, report.collect())) == [("movies", 3, 1, 2), ("ratings", 5, 2, 3)]
    tables = ingest.imported_tables(spark, out)
    assert [tuple(r) for r in read_table(spark, tables, "movies").collect()] == [(1, 'two\nlines, "quoted"', None)]
    texts = {r.text for r in spark.read.parquet(f"{tables}/rejected.parquet").where("file = 'ratings'").collect()}
    assert texts == {'"a\nb",2,3,1', "1,2,3.0,99999999999999999", "1,2"}


@pytest.mark.parametrize("split_bytes", [64, 700, 1 << 20])
def test_records_are_whole_however_a_file_is_split(spark, tmp_path, split_bytes):
    # made-up catalogs: fields with quotes, commas, line breaks, and one longer than several splits
    rng = random.Random(5)
    want = []
    for name in ("a", "b"):
        rows = [(i, "".join(rng.choice(['"', ",", "\n", "\r\n", "é", "x", " "]) for _ in range(rng.randrange(1, 30))), "Drama")
                for i in range(300)]
        rows[100] = (100, "long\n" * 200 + "end", "War")
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as f:
            writer = csv.writer(f, lineterminator="\r\n" if name == "b" else "\n")
            writer.writerows([["movieId", "title\nof the film", "genres"], *rows])
        want += [(*row, None) for row in rows]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        read = csv_io.read_records(spark, str(tmp_path), csv_io.MOVIES_CSV_SCHEMA).drop("path")
        got = [tuple(r) for r in read.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got, key=str) == sorted(want, key=str)


def test_a_quote_inside_a_plain_field_leaves_later_records_alone(spark, tmp_path):
    # made-up catalog with a stray quote
    (tmp_path / "m.csv").write_text('movieId,title,genres\n1,7" single,Drama\n\n2,b,War\n', encoding="utf-8")
    read = csv_io.read_records(spark, str(tmp_path / "m.csv"), csv_io.MOVIES_CSV_SCHEMA)
    assert sorted(r.title for r in read.collect()) == ['7" single', "b"]


def test_seconds_that_no_timestamp_holds_are_quarantined(spark, tmp_path):
    # made-up line for the test
    (tmp_path / "r.csv").write_text("1,2,3.0,99999999999999999\n1,2,3.0,0\n", encoding="utf-8")
    rows, bad = csv_io.read_ratings_csv(spark, str(tmp_path / "r.csv"))
    assert (len(rows.collect()), len(bad.collect())) == (1, 1)
