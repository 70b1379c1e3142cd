"""Properties of loads: rows are kept exactly, other days are left alone, reads prune folders."""

import glob
import json
import os
import uuid
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from landing_days import D1, D2, D3, write_day
from eventlake.plans import loads as L
from eventlake.sources.loaded import read_loaded

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
])
ABSENT = object()

event = st.fixed_dictionaries({
    "id": st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)),
    "event_type": st.sampled_from(["view", "VIEW", " click", "a/b=c", "404", "", None, ABSENT]),
    "value": st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False)),
})


def as_line(e):
    return json.dumps({k: v for k, v in e.items() if v is not ABSENT})


def stored_type(t):
    # Null, absent and empty types share the default folder and read back as null.
    return None if t is ABSENT or t is None or t == "" else t


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(day1=st.lists(event, max_size=12), day2=st.lists(event, min_size=1, max_size=12))
def test_load_keeps_the_multiset_of_rows(spark, tmp_path, day1, day2):
    run = tmp_path / uuid.uuid4().hex
    src, dst = str(run / "src"), str(run / "dst")
    write_day(src, D1, [as_line(e) for e in day1] or [""])
    write_day(src, D2, [as_line(e) for e in day2])
    L.load_window(spark, src, dst, D2, 1, schema=SCHEMA, on_missing="skip")
    want = Counter((d, e["id"], stored_type(e["event_type"]), e["value"])
                   for d, rows in ((D1, day1), (D2, day2)) for e in rows)
    got = Counter(tuple(r) for r in read_loaded(spark, dst).select("date", "id", "event_type", "value").collect())
    assert got == want


def _files(dst, day):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{dst}/date={day.isoformat()}/*/*.parquet")}


def test_reload_leaves_other_days_untouched(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    for i, d in enumerate((D1, D2, D3)):
        write_day(src, d, [f'{{"id":{i},"event_type":"view"}}', f'{{"id":{i + 10},"event_type":"click"}}'])
    L.load_window(spark, src, dst, D3, 2)
    before = {d: _files(dst, d) for d in (D1, D3)}
    assert all(before.values())
    L.reload_days(spark, src, dst, [D2])
    assert {d: _files(dst, d) for d in (D1, D3)} == before
    assert read_loaded(spark, dst).count() == 6


def test_reads_of_the_target_prune_partition_folders(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    for d in (D1, D2, D3):
        write_day(src, d, ['{"id":1,"event_type":"view"}', '{"id":2,"event_type":"click"}'])
    L.load_window(spark, src, dst, D3, 2)
    df = read_loaded(spark, dst, days=[D2], event_types=["view"])
    # Days are pruned by path, so other day folders are not even listed; the
    # type filter prunes leaf folders at planning time.
    files = df.inputFiles()
    assert files and all("/date=2024-01-02/" in f for f in files)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_type" in plan and "= view)" in plan
    assert [tuple(r) for r in df.select("date", "id").collect()] == [(D2, 1)]
