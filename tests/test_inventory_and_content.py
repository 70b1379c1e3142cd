"""Landing inventory (lines, copies, late files) and content fingerprints."""

import json
from datetime import date, datetime

from pyspark.sql import functions as F

from landing_days import D1, D2, write_day
from eventlake.operators.content import conflicting_ids, object_contents


def registry(spark, rows):
    return spark.createDataFrame(rows, "file_path string, day date, producer string, landed_at timestamp_ntz")


def test_conflicting_contents(spark):
    # Made-up deliveries: id 1 repeated with other key order (same content), id 2 with
    # a null field against a missing one, id 3 with another nested value.
    lines = [
        (D1, '{"event_id":1,"a":1,"n":{"x":1,"y":2}}'),
        (D2, '{"n":{"y":2,"x":1},"a":1,"event_id":1}'),
        (D1, '{"event_id":2,"a":null}'),
        (D1, '[{"event_id":2},{"event_id":3,"n":{"x":[1,2]}}]'),
        (D2, '{"event_id":3,"n":{"x":[2,1]}}'),
        (D2, '{"event_id":3,"n":{"x":[2,1]}}'),
    ]
    df = spark.createDataFrame(lines + [(D1, '{"event_id":9,"a":1}')], "date date, line string")
    got = {r["event_id"]: tuple(r)[1:] for r in conflicting_ids(object_contents(df)).collect()}
    expected = {}
    rows = []
    for d, line in lines:
        doc = json.loads(line)
        for obj in doc if isinstance(doc, list) else [doc]:
            rows.append((obj["event_id"], json.dumps(obj, sort_keys=True), d))
    for eid in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == eid]
        versions = {r[1] for r in mine}
        if len(versions) >= 2:
            expected[eid] = (len(versions), len(mine), len({r[2] for r in mine}))
    assert got == expected == {2: (2, 2, 1), 3: (2, 3, 2)}
    assert object_contents(df).filter(F.col("event_id") == 1).select("content").distinct().count() == 1


def test_text_lines_match_file_lines(spark, tmp_path):
    from collections import Counter

    from eventlake.sources.landing import read_lines, read_text_lines

    root = str(tmp_path)
    # Made-up files mixing line breaks, blank lines, a missing final break and a zero-byte file.
    write_day(root, D1, ['{"event_id":1}', "", "  ", "not json"])
    folder = write_day(root, D2, [], name="empty.json")
    with open(f"{folder}/mixed.json", "wb") as f:
        f.write(b'{"event_id":2}\r\n[{"event_id":3}]\r{"event_id":4}\n\n{"event_id":5}')
    want = Counter((r["date"], r["line"]) for r in read_lines(spark, root).collect())
    got = Counter((r["date"], r["line"]) for r in read_text_lines(spark, root).collect())
    assert got == want
    assert sum(want.values()) == 9
    assert read_text_lines(spark, root, []).count() == 0
