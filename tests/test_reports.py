"""Summaries over event rows, checked against plain Python over the same rows."""

from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from eventlake.operators import reports as R

ROWS = [
    # date, event_type, event_id, user_id (text), value, ts, corrupt
    (date(2024, 1, 1), "view", 1, "10", 1.005, "2024-01-01T01:00:00", None),
    (date(2024, 1, 1), "view", 1, "10", 2.5, "2023-12-30 10:00", None),
    (date(2024, 1, 1), "view", 2, "11", None, None, None),
    (date(2024, 1, 1), None, None, None, None, None, "{bad"),
    (date(2024, 1, 1), None, 3, "10", -0.125, "garbage", None),
    (date(2024, 1, 2), "click", 1, "12", 3.0, "2024-01-03", None),
    (date(2024, 1, 2), "click", 4, None, 0.0, "2024-01-02", None),
    (date(2024, 1, 3), "view", 4, "12", 7.0, "2024-01-01", None),
]
DDL = "date date, event_type string, event_id bigint, user_id string, value double, ts string, _corrupt_record string"


def df(spark):
    return spark.createDataFrame(ROWS, DDL)


def test_type_totals(spark):
    got = {(r["date"], r["event_type"]): (r["n_events"], r["value_cents"]) for r in R.type_totals(df(spark)).collect()}
    # 1.005 * 100 is 100.49999999999999 in double precision, so it rounds to 100.
    assert got[(date(2024, 1, 1), "view")] == (3, 100 + 250)
    assert got[(date(2024, 1, 1), None)] == (2, -13)
    assert got[(date(2024, 1, 2), "click")] == (2, 300)


def test_corrupt_and_default_counts(spark):
    got = {r["date"]: (r["n_good"], r["n_corrupt"]) for r in R.corrupt_counts(df(spark)).collect()}
    assert got == {date(2024, 1, 1): (4, 1), date(2024, 1, 2): (2, 0), date(2024, 1, 3): (1, 0)}
    got = {r["date"]: (r["n_default"], r["n_corrupt"]) for r in R.default_partition_counts(df(spark)).collect()}
    assert got == {date(2024, 1, 1): (2, 1), date(2024, 1, 2): (0, 0), date(2024, 1, 3): (0, 0)}


def test_daily_type_users(spark):
    got = {(r["date"], r["event_type"]): (r["n_rows"], r["n_users"]) for r in R.daily_type_users(df(spark)).collect()}
    assert got[(date(2024, 1, 1), "view")] == (3, 2)
    assert got[(date(2024, 1, 1), None)] == (2, 1)
    assert got[(date(2024, 1, 2), "click")] == (2, 1)


def test_duplicates(spark):
    got = {r["date"]: tuple(r)[1:] for r in R.duplicate_summary(df(spark)).collect()}
    assert got[date(2024, 1, 1)] == (4, 3, 1, 1)
    cross = {r["event_id"]: tuple(r)[1:] for r in R.cross_day_duplicates(df(spark)).collect()}
    assert cross == {1: (date(2024, 1, 1), date(2024, 1, 2), 2, 3), 4: (date(2024, 1, 2), date(2024, 1, 3), 2, 2)}


def test_approx_counts_are_close(spark):
    big = spark.range(0, 200_000).select(
        (F.col("id") % 3).cast("int").alias("d"), (F.col("id") % 50_000).alias("event_id"),
        (F.col("id") % 7_000).cast("string").alias("user_id"),
    ).select(F.date_add(F.lit(date(2024, 1, 1)), F.col("d")).alias("date"), "event_id", "user_id")
    exact = {r["date"]: r["n"] for r in big.groupBy("date").agg(F.countDistinct("event_id").alias("n")).collect()}
    for r in R.approx_distinct_ids(big).collect():
        assert abs(r["approx_ids"] - exact[r["date"]]) <= 0.05 * exact[r["date"]]
    users = {r["date"]: r["n"] for r in big.groupBy("date").agg(F.countDistinct("user_id").alias("n")).collect()}
    for r in R.approx_daily_users(big).collect():
        assert abs(r["approx_users"] - users[r["date"]]) <= 0.05 * users[r["date"]]


def test_first_rows_per_day(spark):
    top = R.first_rows(df(spark), ["date"], [F.col("event_id").asc_nulls_last(), F.col("ts").asc_nulls_last()], 2)
    got = sorted((r["date"], r["pos"], r["event_id"]) for r in top.collect())
    assert got == [(date(2024, 1, 1), 1, 1), (date(2024, 1, 1), 2, 1), (date(2024, 1, 2), 1, 1),
                   (date(2024, 1, 2), 2, 4), (date(2024, 1, 3), 1, 4)]


def test_top_groups(spark):
    counts = spark.createDataFrame([(date(2024, 1, 2), "a", 5), (date(2024, 1, 1), None, 5), (date(2024, 1, 1), "b", 9),
                                    (date(2024, 1, 1), "a", 5)], "date date, event_type string, n_rows bigint")
    order = [F.col("n_rows").desc(), F.col("date").asc(), F.col("event_type").asc_nulls_first()]
    got = [(r["pos"], r["event_type"]) for r in R.top_groups(counts, 3, order).orderBy("pos").collect()]
    assert got == [(1, "b"), (2, None), (3, "a")]


def test_event_lags(spark):
    got = Counter({(r["date"], r["lag_days"]): r["n_rows"] for r in R.event_lags(df(spark)).collect()})
    assert got == Counter({(date(2024, 1, 1), 0): 1, (date(2024, 1, 1), 2): 1, (date(2024, 1, 1), None): 2,
                           (date(2024, 1, 2), -1): 1, (date(2024, 1, 2), 0): 1, (date(2024, 1, 3), 2): 1})


def test_preview(spark):
    got = sorted((r["date"], r["pos"], r["event_id"]) for r in R.preview(df(spark), ["event_id", "ts"], 1).collect())
    assert got == [(date(2024, 1, 1), 1, 1), (date(2024, 1, 2), 1, 1), (date(2024, 1, 3), 1, 4)]


def test_weekly_retention(spark):
    # Monday 1 January; rows made up for the test.
    rows = [("1", "2024-01-01 x", 1), ("1", "2024-01-07", 9), ("1", "2024-01-08", 8), ("2", None, 3), ("2", "bad", 16), ("3", "2024-01-09", 1), (None, None, 1)]
    table = spark.createDataFrame([(user, ts, date(2024, 1, day)) for user, ts, day in rows], "user_id string, ts string, date date")
    weeks = [date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 15)]
    assert {tuple(r) for r in R.weekly_retention(table).collect()} == {
        (weeks[0], weeks[0], 2, 2), (weeks[0], weeks[1], 1, 2), (weeks[0], weeks[2], 1, 2), (weeks[1], weeks[1], 1, 1)}
