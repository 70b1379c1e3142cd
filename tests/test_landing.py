"""Reading day folders of raw JSON Lines: types, malformed lines, gaps."""

import json
import os

from pyspark.sql import functions as F

from landing_days import D1, D2, D3, write_day
from eventlake.functions.schemas import schema_rows
from eventlake.sources.landing import (
    day_statuses, infer_schema, line_kind, missing_days, read_events, read_lines,
)

# Made-up events for the tests.
TYPED = [
    '{"event_type":"view","id":1,"ok":true,"score":1.5,"ts":"2024-01-01T00:00:00","geo":{"zone":3},'
    '"tags":["a"],"big":123456789012345678901234,"mixed":1,"nothing":null,"hollow":{}}',
    '{"event_type":"click","id":2,"mixed":"a"}',
]
# Deliberately malformed lines, made up for the tests.
MALFORMED = [
    '{"id":1,"event_type":"view"}',
    '{bad',
    '',
    '{"id":"x","event_type":"view"}',
    '[{"id":2,"event_type":"click"},{"id":3,"event_type":"click"}]',
]


def test_inferred_types(spark, tmp_path):
    root = str(tmp_path)
    write_day(root, D1, TYPED)
    got = dict(schema_rows(infer_schema(spark, root, [D1])))
    assert got == {
        "big": "decimal(24,0)", "event_type": "string", "geo": "struct<zone:bigint>", "id": "bigint",
        "mixed": "string", "nothing": "string", "ok": "boolean", "score": "double",
        "tags": "array<string>", "ts": "string",
    }


def test_malformed_lines_kept_with_inferred_types(spark, tmp_path):
    root = str(tmp_path)
    write_day(root, D1, MALFORMED)
    rows = read_events(spark, root, [D1]).collect()
    assert len(rows) == 5
    assert sum(r["_corrupt_record"] is not None for r in rows) == 1
    assert {r["date"] for r in rows} == {D1}


def test_malformed_lines_with_declared_types(spark, tmp_path):
    from pyspark.sql import types as T

    root = str(tmp_path)
    write_day(root, D1, MALFORMED)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("event_type", T.StringType())])
    df = read_events(spark, root, [D1], schema).select("id", "event_type", "_corrupt_record").cache()
    rows = df.collect()
    assert len(rows) == 5
    bad = [r for r in rows if r["_corrupt_record"] is not None]
    assert len(bad) == 2
    assert any(r["id"] is None and r["event_type"] == "view" for r in bad)


def test_day_status_and_gaps(spark, tmp_path):
    root = str(tmp_path)
    write_day(root, D1, ['{"id":1}'])
    write_day(root, D2, [])
    st = day_statuses(spark, root, [D1, D2, D3])
    assert st[D1][2] == "ok" and st[D2][2] == "empty" and st[D3][2] == "absent"
    assert sorted(tuple(r) for r in missing_days(spark, root, [D1, D2, D3]).collect()) == [
        (D2, "empty"), (D3, "absent")]


def test_payload_date_is_kept_beside_folder_date(spark, tmp_path):
    root = str(tmp_path)
    write_day(root, D2, ['{"id":1,"event_type":"view","date":"2024-01-01"}', '{"id":2,"event_type":"view"}'])
    rows = sorted(read_events(spark, root, [D2]).select("id", "date", "payload_date").collect())
    assert [tuple(r) for r in rows] == [(1, D2, "2024-01-01"), (2, D2, None)]


def test_only_requested_folders_are_read(spark, tmp_path):
    root = str(tmp_path)
    write_day(root, D1, ['{"id":1}'])
    write_day(root, D2, ['{"id":2}'])
    df = read_events(spark, root, [D2])
    assert all("date=2024-01-02" in f for f in df.inputFiles())
    assert [r["id"] for r in df.collect()] == [2]


def test_line_kind_agrees_with_reader(spark, tmp_path):
    """The line classifier marks exactly the lines the JSON reader keeps as text."""
    root = str(tmp_path)
    lines = MALFORMED + ['   ', '[]', '{}', '[1,2]', '"text"', '{"a":{"b":[1,{"c":2}]}}', '{"a":1',
                         '[{"a":1},{"b":2},{"c":3}]', '<html>502</html>', '{"a":"x\\"y"}']
    write_day(root, D1, lines)
    kinds = {r["line_no"]: r["kind"] for r in
             read_lines(spark, root, [D1]).select("line_no", line_kind(F.col("line")).alias("kind")).collect()}
    assert len(kinds) == len(lines)
    reader = read_events(spark, root, [D1]).select("a", "_corrupt_record").cache()
    corrupt = sorted(r["_corrupt_record"] for r in reader.collect() if r["_corrupt_record"] is not None)
    assert corrupt == sorted(lines[i - 1] for i, k in kinds.items() if k == "malformed")
    expected_rows = sum({"object": 1, "malformed": 1, "blank": 0}.get(k, 0) for k in kinds.values()) + sum(
        len(json.loads(lines[i - 1])) for i, k in kinds.items() if k == "array")
    assert reader.count() == expected_rows


def test_read_lines_keeps_order_and_trailing_blank(spark, tmp_path):
    root = str(tmp_path)
    folder = write_day(root, D1, ["a", "", "b", ""])
    assert os.path.getsize(os.path.join(folder, "part-00000.json")) == len("a\n\nb\n\n")
    got = [(r["line_no"], r["line"]) for r in read_lines(spark, root, [D1]).orderBy("line_no").collect()]
    assert got == [(1, "a"), (2, ""), (3, "b"), (4, "")]


def test_read_window_and_day(spark, tmp_path):
    import pytest

    from eventlake.sources.landing import MissingDaysError, read_day, read_window

    root = str(tmp_path)
    write_day(root, D1, ['{"id":1,"v":1}'])
    write_day(root, D3, ['{"id":3,"v":1.5}'])
    with pytest.raises(MissingDaysError) as err:
        read_window(spark, root, D3, 2)
    assert err.value.missing == [(D2, "absent")]
    df = read_window(spark, root, D3, 2, on_missing="skip")
    assert sorted((r["date"], r["v"]) for r in df.collect()) == [(D1, 1.0), (D3, 1.5)]
    assert [r["v"] for r in read_day(spark, root, D1).collect()] == [1]


def test_calendar(spark):
    from eventlake.functions.dates import calendar, window_days

    assert [r["day"] for r in calendar(spark, "2024-3-2", 3).collect()] == window_days("2024-03-02", 3)
    assert calendar(spark, "2024-03-02", -1).count() == 0


def test_lines_with_more_than_one_value_are_malformed(spark):
    # Lines made up for the test.
    lines = ['{"a":1}{"a":2}', '{"a":1} {"a":2}', '{"a":1},{"a":2}', '{"a":1} junk', '{"a":1}]', '[{"a":1}] {"a":3}']
    table = spark.createDataFrame([(line,) for line in [*lines, '{"a":1} ', '[{"a":1}, {"a":2}]']], "line string")
    kinds = [r[0] for r in table.select(line_kind(F.col("line"))).collect()]
    assert kinds == ["malformed"] * len(lines) + ["object", "array"]


def test_joined_lines_are_kept_whole(spark, tmp_path):
    root = str(tmp_path)
    # Lines made up for the test.
    joined = ['{"id":1,"v":"a"}{"id":2}', '{"id":1} junk', '{"id":1},{"id":2}', '[{"id":1}] {"id":3}', '{"id":1}}']
    write_day(root, D1, ['{"id":7,"v":12.50}', *joined, '{bad', '', '[{"id":8},{"id":9}]'], "part-00000.json")
    write_day(root, D1, ['{"id":10,"v":12.50}'], "part-00001.json")
    # A value that is text makes the column one, so that numbers are kept as written.
    write_day(root, D2, ['{"id":11}', '{"id":12,"v":"b"}'])
    rows = read_events(spark, root, [D1, D2]).select("id", "v", "date", "_corrupt_record").collect()
    assert sorted(r["_corrupt_record"] for r in rows if r["id"] is None) == sorted([*joined, "{bad"])
    assert sorted(tuple(r)[:3] for r in rows if r["id"] is not None and r["_corrupt_record"] is None) == [
        (7, "12.50", D1), (8, None, D1), (9, None, D1), (10, "12.50", D1), (11, None, D2), (12, "b", D2)]
    assert len(rows) == 12


def test_hidden_files_and_folders_do_not_make_a_day(spark, tmp_path):
    root = str(tmp_path)
    write_day(root, D1, ['{"id":1}'], "_temporary.json")
    write_day(root, D2, ['{"id":1}'])
    write_day(root, D2, [], "part-00001.json")
    assert day_statuses(spark, root, [D1, D2]) == {D1: (0, 0, "empty", 0), D2: (2, 1, "ok", 9)}


def test_types_come_from_whole_lines_only(spark, tmp_path):
    root = str(tmp_path)
    write_day(root, D1, ['{"a":1,"v":7.00}', '{"b":1}{"c":2}', '[{"a":2,"v":1},{"a":3}]'])
    assert infer_schema(spark, root, [D1]).simpleString() == "struct<_corrupt_record:string,a:bigint,v:double>"
    loaded = read_events(spark, root, [D1])
    assert "b" not in loaded.columns
    assert sorted((r["a"] or 0, r["v"] or 0.0, r["_corrupt_record"]) for r in loaded.collect()) == [
        (0, 0.0, '{"b":1}{"c":2}'), (1, 7.0, None), (2, 1.0, None), (3, 0.0, None)]
