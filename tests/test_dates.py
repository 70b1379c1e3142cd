from datetime import date, timedelta

import pytest

from eventlake.functions.dates import expand_requests, parse_day, require_day, validate_requests, window_days


@pytest.mark.parametrize("text,expected", [
    ("2024-03-16", date(2024, 3, 16)),
    ("2024-3-16", date(2024, 3, 16)),
    ("2024-3-5", date(2024, 3, 5)),
    (" 2024-04-10", None),
    ("2024/04/12", None),
    ("2024-02-30", None),
    ("2024-04-31", None),
    ("24-04-01", None),
    ("2024-04-01 ", None),
    ("", None),
    (None, None),
])
def test_parse_day_is_strict(text, expected):
    assert parse_day(text) == expected


def test_require_day_raises():
    with pytest.raises(ValueError):
        require_day("2024-02-30")


@pytest.mark.parametrize("lookback,n", [(7, 8), (0, 1), (-1, 0), (None, 1), (60, 61)])
def test_window_counts_both_ends(lookback, n):
    days = window_days("2024-03-15", lookback)
    assert len(days) == n
    if n:
        assert days[-1] == date(2024, 3, 15)
        assert days == sorted(days)
        assert days[0] == date(2024, 3, 15) - timedelta(days=n - 1)


def test_requests_in_spark_match_python(spark):
    rows = [(1, "2024-3-16", None), (2, " 2024-04-10", 3), (3, "2024-02-30", 1), (4, "2024-03-20", -1),
            (5, None, 2), (6, "2024-04-28", 0), (7, "2024-03-15", 7), (8, "2024/04/12", 1)]
    df = spark.createDataFrame(rows, "request_id bigint, end_date string, lookback_days int")
    got = {r["request_id"]: r for r in validate_requests(df).collect()}
    for rid, end, lb in rows:
        d = parse_day(end)
        assert got[rid]["valid"] == (d is not None)
        if d is not None:
            n = len(window_days(d, lb))
            assert got[rid]["n_days"] == n
            assert got[rid]["end_day"] == d
    cal = sorted((r["request_id"], r["day"]) for r in expand_requests(df).collect())
    expected = sorted((rid, d) for rid, end, lb in rows if parse_day(end) for d in window_days(parse_day(end), lb))
    assert cal == expected


def test_requests_table(spark, data_dir):
    from eventlake.plans.requests import date_window, read_table, request_validation

    tables = f"{data_dir}/sf0.001"
    raw = read_table(spark, tables, "load_requests").collect()
    got = {r["request_id"]: r for r in request_validation(spark, tables).collect()}
    assert set(got) == {r["request_id"] for r in raw}
    expected = sorted((r["request_id"], d) for r in raw if parse_day(r["end_date"])
                      for d in window_days(parse_day(r["end_date"]), r["lookback_days"]))
    assert sorted((r["request_id"], r["day"]) for r in date_window(spark, tables).collect()) == expected


@pytest.mark.parametrize("name", ["request_validation", "date_window"])
def test_request_queries_match_their_sql(spark, data_dir, name):
    import duckdb

    from eventlake.plans import requests as RQ

    tables = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW load_requests AS SELECT * FROM read_parquet('{tables}/load_requests.parquet')")
    sql = {"request_validation": RQ.REQUEST_VALIDATION_SQL, "date_window": RQ.DATE_WINDOW_SQL}[name]
    expected = sorted(con.execute(sql).fetchall(), key=repr)
    got = sorted((tuple(r) for r in getattr(RQ, name)(spark, tables).collect()), key=repr)
    assert got == expected


def test_odd_day_arguments():
    from datetime import date, datetime

    assert parse_day("2024-03-15\n") is None
    assert parse_day(datetime(2024, 3, 15, 7)) == date(2024, 3, 15)
