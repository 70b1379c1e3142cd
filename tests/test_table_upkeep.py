"""Clean tables, nightly loads, erasure and migration over small landing folders made up for the tests."""

import gzip
import json
from collections import Counter
from datetime import date, datetime
from threading import Barrier

import pytest
from landing_days import D1, D2, D3, write_day

from eventlake.functions.schemas import declared_schema
from eventlake.plans import loads
from eventlake.plans.clean import clean_events, read_clean
from eventlake.plans.loads import load_days_sequentially
from eventlake.plans.type_tables import type_folder, write_type_tables
from eventlake.sources.landing import MissingDaysError
from eventlake.sources.loaded import read_loaded


def event(number, **fields):
    return json.dumps({"event_id": number, "event_type": "view", "ts": f"2024-01-0{1 + number % 3}T10:00:00Z", **fields})


def contents(rows, *columns):
    return Counter(tuple(r) for r in rows.select(*columns).collect())


def test_clean_table_keeps_the_last_delivery_whole(spark, tmp_path):
    root = str(tmp_path / "landing")
    # The file that sorts first landed last, so its delivery of event 1 counts, without the value of the others.
    write_day(root, D1, [event(1, geo={"lat": 1.5}), event(2, value=1), event(1, value=9)], "a.json")
    write_day(root, D1, [event(1, value=7), event(2, value=5), "", "no json", '{"event_id":3}{"event_id":4}'], "b.json")
    write_day(root, D2, [f"[{event(5, value=1)},{event(5, value=2.5)}]", '{"event_id":"6"}', '{"event_type":"x"}'], "c.json")
    write_day(root, D2, ['{"event_id":7,"event_type":404,"ts":"2024-02-30 1","date":"x"}', '{"event_id":8,"event_type":""}'], "d.json")
    names = {f"date={day}/{name}": hour for day, name, hour in [(D1, "a.json", 5), (D1, "b.json", 4), (D2, "c.json", 4)]}
    files = spark.createDataFrame([(path, datetime(2024, 1, 3, hour)) for path, hour in names.items()], "file_path string, landed_at timestamp")
    target, rejects = str(tmp_path / "clean"), str(tmp_path / "rejects")
    for _ in range(2):
        clean_events(spark, root, files, target, rejects)
    rows = {r["event_id"]: r for r in read_clean(spark, target).collect()}
    assert {number: (r["value"], r["event_day"], r["event_type"]) for number, r in rows.items()} == {
        1: (9.0, D2, "view"), 2: (1.0, D3, "view"), 5: (2.5, D3, "view"), 7: (None, D2, "404"), 8: (None, D2, None)}
    assert rows[1]["geo"] is None and rows[7]["payload_date"] == "x" and rows[7]["date"] == D2
    assert contents(spark.read.parquet(rejects), "reason", "text") == Counter([
        ("malformed", "no json"), ("malformed", '{"event_id":3}{"event_id":4}'), ("no event id", '{"event_id":"6"}'), ("no event id", '{"event_type":"x"}')])


def test_days_are_replaced_side_by_side(spark, tmp_path, monkeypatch):
    root, target = str(tmp_path / "landing"), str(tmp_path / "target")
    for number, day in enumerate([D1, D2, D3]):
        write_day(root, day, [event(number)])
    together, replace = Barrier(3, timeout=60), loads.replace_day

    def replaced(*args):
        together.wait()
        replace(*args)

    monkeypatch.setattr(loads, "replace_day", replaced)
    loads.reload_days(spark, root, target, [D1, D2, D3])
    assert contents(read_loaded(spark, target), "date", "event_id") == Counter([(D1, 0), (D2, 1), (D3, 2)])


def test_type_tables_have_their_own_columns_only(spark, tmp_path):
    root, target = str(tmp_path / "landing"), str(tmp_path / "types")
    write_day(root, D1, ['{"event_type":"View ","user_id":"7","geo":{"lat":1,"alt":2.5}}', '{"event_type":"view","date":"d","tags":[]}', "", "no json"])
    write_day(root, D2, ['[{"event_type":"a/b","value":"x","note":""},{"event_type":" "}]', '{"event_type":404,"value":1e2,"geo":{}}', "[]"])
    fields = [("event_type", "string"), ("user_id", "bigint"), ("value", "double"), ("geo", "struct<lat: double>"), ("tags", "array<string>")]
    for _ in range(2):
        report = write_type_tables(spark, root, target, declared_schema(fields))
    assert contents(report, *report.columns) == Counter([
        ("view", "user_id", "bigint", 1, 2), ("view", "geo.lat", "double", 1, 2), ("view", "geo.alt", "string", 1, 2),
        ("view", "payload_date", "string", 1, 2), ("view", "tags", "array<string>", 1, 2), ("a/b", "note", "string", 1, 1),
        ("404", "value", "double", 1, 1), (None, "_corrupt_record", "string", 1, 2)])
    views = spark.read.parquet(type_folder(target, "view"))
    assert set(views.columns) == {"date", "event_type", "user_id", "geo.lat", "geo.alt", "payload_date", "tags"}
    assert contents(views, "date", "user_id", "`geo.lat`") == Counter([(D1, 7, 1.0), (D1, None, None)])
    assert contents(spark.read.parquet(type_folder(target, None)), "date", "_corrupt_record") == Counter([(D1, "no json"), (D2, None)])
    assert spark.read.parquet(type_folder(target, "a/b")).count() == 1
