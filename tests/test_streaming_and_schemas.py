"""Streaming ingestion across restarts, and per-day schema drift reports."""

from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from landing_days import D1, D2, D3, write_day
from eventlake.plans.loads import load_day, reload_days
from eventlake.plans.schema_reports import declared_differences, drift_report, producer_drift, schemas_by_day

SCHEMA = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("event_type", T.StringType()),
                       T.StructField("user_id", T.LongType())])


def test_schema_drift_and_declared_differences(spark, tmp_path):
    root = str(tmp_path)
    write_day(root, D1, ['{"id":1,"value":1,"user_id":5}'])
    write_day(root, D2, ['{"id":2,"value":1.5,"user_id":"6","device":"x"}', "{bad"])
    write_day(root, D3, ['{"id":3,"value":2.5,"user_id":7}'])
    schemas = schemas_by_day(spark, root, [D1, D2, D3])
    by_day = {(r["date"], r["column_name"]): r["data_type"] for r in schemas.collect()}
    assert by_day[(D1, "value")] == "bigint" and by_day[(D2, "value")] == "double"
    assert by_day[(D2, "_corrupt_record")] == "string" and (D1, "_corrupt_record") not in by_day
    drift = sorted((r["date"], r["column_name"], r["change"], r["old_type"], r["new_type"])
                   for r in drift_report(schemas).collect())
    assert drift == [
        (D2, "device", "added", None, "string"),
        (D2, "user_id", "type_changed", "bigint", "string"),
        (D2, "value", "type_changed", "bigint", "double"),
        (D3, "device", "removed", "string", None),
        (D3, "user_id", "type_changed", "string", "bigint"),
    ]
    fields = spark.createDataFrame(
        [("id", "bigint", None), ("user_id", "bigint", None), ("device", "string", D2), ("geo", "struct<a:bigint>", None)],
        "field_name string, data_type string, since_day date")
    issues = sorted((r["date"], r["field_name"], r["issue"]) for r in declared_differences(schemas, fields).collect())
    assert issues == [(D2, "user_id", "type"), (D3, "device", "absent")]


def test_streamed_lines_give_the_rows_of_a_batch_read(spark, tmp_path):
    from collections import Counter

    from pyspark.sql import functions as F

    from eventlake.sources.landing import line_events, read_events, read_text_lines

    # Lines made up for the test, some of them malformed.
    lines = ['{"id":1,"event_type":"view","tags":["a",null]}', '{"id":"x","event_type":"view"}', '{"id":2}{"id":3}', '{bad', '', '  ',
             '[{"id":4,"event_type":404},{"id":"y","event_type":"click"}]', '[]', '[1,2]', '{}', '"text"', 'null', '[{"id":5}] {"id":6}',
             '{"id":7,"tags":"no list"}', '{"id":8,"event_type":{"a":[1,"b"]}}', '{"id":9.5}', '[{"id":1},null]', '{"id":null,"event_type":""}']
    write_day(str(tmp_path), D1, lines)
    schema = T.StructType.fromDDL("id long, event_type string, tags array<string>")
    columns = ["id", "event_type", "tags", "_corrupt_record"]
    batch = read_events(spark, str(tmp_path), [D1], schema).select(*columns)
    single = read_text_lines(spark, str(tmp_path), [D1]).select(F.inline(line_events(F.col("line"), schema))).select(*columns)
    assert Counter(map(str, single.collect())) == Counter(map(str, batch.collect()))


def test_drift_of_each_producer(spark, tmp_path):
    root = str(tmp_path)
    write_day(root, D1, ['{"a":1,"b":2}'], "x.json")
    write_day(root, D1, ['{"a":1}', "no json"], "y.json")
    write_day(root, D2, ["no json"], "x.json")
    write_day(root, D2, ['{"a":1.0}'], "y.json")
    write_day(root, D3, ['[{"a":"t"},{"A":[]}]'], "x.json")
    names = {"x.json": None, "y.json": "web"}
    files = spark.createDataFrame([(f"date={day}/{name}", who) for day in (D1, D2, D3) for name, who in names.items()], "file_path string, producer string")
    assert {tuple(r) for r in producer_drift(spark, root, files).collect()} == {
        ("web", D2, D1, "a", "type_changed", "bigint", "double"), (None, D3, D1, "a", "type_changed", "bigint", "string"),
        (None, D3, D1, "b", "removed", "bigint", None), (None, D3, D1, "A", "added", None, "array<string>")}
