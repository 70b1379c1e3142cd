"""Partitioned sink, window loads, reloads, catch-up, repair and compaction."""

import glob
import os
from threading import Barrier

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landing_days import D1, D2, D3, write_day
from eventlake.plans import loads as L
from eventlake.sources.loaded import  read_loaded

AWKWARD = [
    '{"id":1,"event_type":"view"}',
    '{"id":2,"event_type":null}',
    '{"id":3,"event_type":""}',
    '{"id":4}',
    '{"id":5,"event_type":"a/b=c"}',
    '{"id":6,"event_type":" click"}',
    '{"id":7,"event_type":404}',
]


def leaves(target):
    return sorted({os.path.basename(os.path.dirname(p)) for p in glob.glob(f"{target}/date=*/event_type=*/*.parquet")})


def test_partition_values_round_trip(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    write_day(src, D1, AWKWARD)
    L.load_day(spark, src, dst, "2024-1-1")
    assert leaves(dst) == ["event_type= click", "event_type=404", "event_type=__HIVE_DEFAULT_PARTITION__",
                           "event_type=a%2Fb%3Dc", "event_type=view"]
    back = {r["id"]: r["event_type"] for r in read_loaded(spark, dst).collect()}
    assert back == {1: "view", 2: None, 3: None, 4: None, 5: "a/b=c", 6: " click", 7: "404"}
    L.load_day(spark, src, dst, "2024-01-01")
    assert read_loaded(spark, dst).count() == 2 * len(AWKWARD)


def test_window_load_fails_before_writing(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    write_day(src, D1, ['{"id":1,"event_type":"view"}'])
    write_day(src, D3, [])
    with pytest.raises(L.MissingDaysError) as err:
        L.load_window(spark, src, dst, D3, 2)
    assert err.value.missing == [(D2, "absent"), (D3, "empty")]
    assert not os.path.exists(dst)
    rep = L.load_window(spark, src, dst, D3, 2, on_missing="skip")
    assert rep.loaded == [D1] and [d for d, _ in rep.skipped] == [D2, D3]
    assert read_loaded(spark, dst).count() == 1


def test_bad_day_argument_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        L.load_day(spark, str(tmp_path), str(tmp_path / "dst"), "2024-02-30")


def test_drift_reconciled_on_read(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    write_day(src, D1, ['{"id":1,"event_type":"view","value":1}'])
    write_day(src, D2, ['{"id":2,"event_type":"view","value":1.5,"device":"phone"}'])
    L.load_days_sequentially(spark, src, dst, [D1, D2])
    df = read_loaded(spark, dst, reconcile=True)
    assert dict((f.name, f.dataType) for f in df.schema.fields)["value"] == T.DoubleType()
    assert sorted(tuple(r) for r in df.select("id", "value", "device").collect()) == [(1, 1.0, None), (2, 1.5, "phone")]


def test_reload_replaces_whole_day(spark, tmp_path):
    src, fixed, dst = str(tmp_path / "src"), str(tmp_path / "fixed"), str(tmp_path / "dst")
    write_day(src, D1, ['{"id":1,"event_type":"view"}', '{"id":2,"event_type":"error"}'])
    write_day(src, D2, ['{"id":3,"event_type":"view"}'])
    L.load_window(spark, src, dst, D2, 1)
    write_day(fixed, D1, ['{"id":1,"event_type":"view"}'])
    for _ in range(2):
        L.reload_days(spark, fixed, dst, [D1])
        got = sorted((r["date"], r["id"], r["event_type"]) for r in read_loaded(spark, dst).collect())
        assert got == [(D1, 1, "view"), (D2, 3, "view")]
    assert "event_type=error" not in leaves(dst)


def test_window_load_equals_day_loads_with_fixed_schema(spark, tmp_path):
    src = str(tmp_path / "src")
    write_day(src, D1, ['{"id":1,"event_type":"view","v":1}', '{"id":1,"event_type":"view","v":1}', '{x'])
    write_day(src, D2, ['[{"id":2,"event_type":"a"},{"id":3,"event_type":"b"}]'])
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("event_type", T.StringType()),
                           T.StructField("v", T.DoubleType())])
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    L.load_window(spark, src, one, D2, 1, schema=schema)
    for d in (D1, D2):
        L.load_day(spark, src, many, d, schema=schema)
    cols = ["date", "event_type", "id", "v", "_corrupt_record"]
    a = sorted((tuple(r) for r in read_loaded(spark, one).select(*cols).collect()), key=repr)
    b = sorted((tuple(r) for r in read_loaded(spark, many).select(*cols).collect()), key=repr)
    assert a == b and len(a) == 5


def test_load_pending_loads_each_day_once(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    for d in (D1, D2, D3):
        write_day(src, d, [f'{{"id":{d.day},"event_type":"view"}}'])
    L.load_day(spark, src, dst, D1)
    assert L.load_pending(spark, src, dst, D3, 2).loaded == [D2, D3]
    assert L.load_pending(spark, src, dst, D3, 2).loaded == []
    assert sorted(r["id"] for r in read_loaded(spark, dst).collect()) == [1, 2, 3]


def test_repair_reloads_only_lagging_days(spark, tmp_path):
    early, full, dst = str(tmp_path / "early"), str(tmp_path / "full"), str(tmp_path / "dst")
    write_day(early, D1, ['{"id":1,"event_type":"view"}'])
    write_day(early, D2, ['{"id":2,"event_type":"view"}'])
    write_day(full, D1, ['{"id":1,"event_type":"view"}'])
    write_day(full, D2, ['{"id":2,"event_type":"view"}'])
    write_day(full, D2, ['{"id":4,"event_type":"click"}'], name="part-00001.json")
    L.load_days_sequentially(spark, early, dst, [D1, D2])
    rep = {r["date"]: tuple(r)[1:] for r in L.repair_days(spark, full, dst, [D1, D2]).collect()}
    assert rep == {D1: (1, 1, False), D2: (1, 2, True)}


def test_single_file_loads_of_different_days_run_side_by_side(spark, tmp_path, monkeypatch):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    # Text with two values in one line, made up for this test, stays whole.
    write_day(src, D1, ['{"id":1,"event_type":"view"}{"id":2}', '{"id":3,"event_type":"view"}'])
    write_day(src, D2, ['{"id":4,"event_type":"view"}'])
    append, both = L.append_to_day, Barrier(2, timeout=120)

    def appended_together(*args):
        both.wait()
        append(*args)

    monkeypatch.setattr(L, "append_to_day", appended_together)
    L.load_files_one_by_one(spark, src, dst, [D1, D2])
    rows = read_loaded(spark, dst, reconcile=True).select("date", "event_type", "id", "_corrupt_record").collect()
    assert {tuple(r) for r in rows} == {
        (D1, None, None, '{"id":1,"event_type":"view"}{"id":2}'), (D1, "view", 3, None), (D2, "view", 4, None)}


def test_declared_misfits_name_the_field(spark, tmp_path):
    from eventlake.operators.reports import declared_misfits

    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    # Made-up rows: a quoted user id, a text value, a syntax error and an array
    # whose second element carries a quoted user id.
    write_day(src, D1, ['{"id":1,"event_type":"view","user_id":"7"}', '{"id":2,"event_type":"view","value":"x"}',
                        '{"id":3,"event_type":"view","user_id":3,"value":1}', "{oops",
                        '[{"id":4,"user_id":4},{"id":5,"user_id":"5"}]'])
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("event_type", T.StringType()),
                           T.StructField("user_id", T.LongType()), T.StructField("value", T.DoubleType())])
    L.load_day(spark, src, dst, D1, schema=schema)
    got = {(r["field_name"]): r["n_rows"] for r in declared_misfits(read_loaded(spark, dst), schema).collect()}
    assert got == {"user_id": 2, "value": 1, None: 1}


def test_read_loaded_widens_conflicting_days_by_default(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    write_day(src, D1, ['{"id":1,"event_type":"v","value":1,"u":5}'])
    write_day(src, D2, ['{"id":2,"event_type":"v","value":1.5,"u":"x","device":"p"}'])
    L.load_days_sequentially(spark, src, dst, [D1, D2])
    got = sorted(tuple(r) for r in read_loaded(spark, dst).select("id", "value", "u", "device").collect())
    assert got == [(1, 1.0, "5", None), (2, 1.5, "x", "p")]
    write_day(src, D3, ['{"id":3,"event_type":"v","value":2.5,"u":"y"}'])
    L.load_day(spark, src, dst, D3)
    assert read_loaded(spark, dst, days=[D2, D3]).select("device").count() == 2


def test_reload_replaces_whole_days_in_a_dynamic_session(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    write_day(src, D1, ['{"event_id": 1, "event_type": "view"}', '{"event_id": 2, "event_type": "click"}'])
    L.load_day(spark, src, dst, D1)
    write_day(src, D1, ['{"event_id": 1, "event_type": "view"}'])
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        L.reload_days(spark, src, dst, [D1])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert [r["event_id"] for r in read_loaded(spark, dst).collect()] == [1]


def test_a_day_gone_from_the_source_is_not_repaired(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    write_day(src, D1, ['{"event_id": 1, "event_type": "view"}'])
    L.load_day(spark, src, dst, D1)
    rows = L.repair_days(spark, str(tmp_path / "other"), dst, [D1]).collect()
    assert [(r["rows_before"], r["rows_after"], r["repaired"]) for r in rows] == [(1, 1, False)]


def test_a_field_named_date_finds_a_free_name(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    write_day(src, D1, ['{"event_type": "view", "date": "a", "payload_date": "b"}'])
    L.load_day(spark, src, dst, D1)
    row = read_loaded(spark, dst).first()
    assert (row["date"], row["payload_date"], row["payload_date_"]) == (D1, "b", "a")


def test_a_read_of_one_type_opens_no_other_file(spark, tmp_path):
    src, dst = str(tmp_path / "s"), str(tmp_path / "t")
    write_day(src, D1, ['{"event_id":1,"event_type":"promo/a=1"}', '{"event_id":2,"event_type":"view"}'])
    L.load_day(spark, src, dst, "2024-01-01")
    for path in glob.glob(f"{dst}/date=*/event_type=view/*.parquet"):
        with open(path, "wb") as file:  # deliberately corrupted for the test
            file.write(b"damaged")
    assert [r["event_id"] for r in read_loaded(spark, dst, [D1], ["promo/a=1"]).collect()] == [1]
    assert read_loaded(spark, dst, [], ["view"]).count() == 0


def test_days_loaded_apart_with_other_types_verify(spark, tmp_path):
    from eventlake.plans.audits import verify_days

    src, dst = str(tmp_path / "s"), str(tmp_path / "t")
    write_day(src, D1, ['{"event_id":1,"event_type":"view","value":12.50,"date":"x"}', "oops"])
    write_day(src, D2, ['{"event_id":2,"event_type":404,"value":"much"}'])
    write_day(src, D3, ['{"event_id":3,"value":1}'])
    for day in ("2024-01-01", "2024-01-02"):
        L.load_day(spark, src, dst, day)
    got = [tuple(r)[1:] for r in verify_days(spark, src, dst, [D1, D2, D3]).orderBy("date").collect()]
    assert got == [(2, 2, 0, 0), (1, 1, 0, 0), (1, 0, 1, 0)]


def test_a_load_that_left_out_a_field_does_not_verify(spark, tmp_path):
    from eventlake.plans.audits import verify_days

    src, dst = str(tmp_path / "s"), str(tmp_path / "t")
    write_day(src, D1, ['{"event_id":1,"event_type":"view","device":"x"}', '{"event_id":2,"event_type":"view"}'])
    fields = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("event_type", T.StringType())])
    L.load_day(spark, src, dst, "2024-01-01", fields)
    assert [tuple(r)[1:] for r in verify_days(spark, src, dst, [D1]).collect()] == [(2, 2, 1, 1)]
