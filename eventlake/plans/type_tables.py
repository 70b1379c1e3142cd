"""One flat, typed table per event type, each with just the fields that its events carry.

The landing area mixes all types of events, so a table of all of them has many columns that are null for most rows.
:func:`write_type_tables` parses the raw lines once into a working copy with all columns, counts there which
of them each type fills, and writes every type's rows with those columns only.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.schemas import CORRUPT_COLUMN
from eventlake.functions.storage import new_folder
from eventlake.plans.migrate import converted
from eventlake.sources.landing import PAYLOAD_DATE, inferred_schema, line_kind, read_text_lines

REPORT_SCHEMA = "event_type string, column_name string, data_type string, n_filled bigint, n_rows bigint"


def type_folder(target: str, event_type: str | None) -> str:
    """Where the table of an event type is; events without a type and malformed lines have one too."""
    return f"{target.rstrip('/')}/" + ("no_type" if event_type is None else f"type={quote(event_type, safe='')}")


def all_fields(found: T.StructType, declared: T.StructType) -> T.StructType:
    """The fields of both, down to those inside objects. A declared type counts; undeclared values are text."""
    known = {f.name: f.dataType for f in declared.fields}
    seen = {f.name: f.dataType for f in found.fields}
    fields = T.StructType()
    for name in known | seen:
        kind, have = known.get(name), seen.get(name)
        if isinstance(have, T.StructType) and (kind is None or isinstance(kind, T.StructType)):
            kind = all_fields(have, kind or T.StructType())
        fields.add(name, kind or T.StringType())
    return fields


def as_text(kind: T.DataType) -> T.DataType:
    """The type with text in place of every single value, so that a quoted number can be read as one."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, as_text(f.dataType)) for f in kind.fields])
    return kind if isinstance(kind, T.ArrayType) else T.StringType()


def flat_columns(fields: T.StructType, parent: Column, prefix: str = "") -> Iterator[tuple[str, T.DataType, Column]]:
    """Name, type and value of each field that is no object, named by its path."""
    for f in fields.fields:
        value = parent[f.name]
        if isinstance(f.dataType, T.StructType):
            yield from flat_columns(f.dataType, value, f"{prefix}{f.name}.")
        else:
            yield prefix + f.name, f.dataType, converted(value, as_text(f.dataType), f.dataType)


def write_type_tables(spark: SparkSession, source: str, target: str, schema: T.StructType) -> DataFrame:
    """Write the events of all landed days as one table per event type under ``target`` (see :func:`type_folder`).

    A type is ``event_type`` as text, in lower case and without spaces around it.  Each row keeps its folder's
    ``date``.  Fields of objects become columns such as ``geo.lat``; arrays stay whole.  Columns have the type that
    ``schema`` declares, or are text, and a value that doesn't fit is null.  A payload field named ``date`` is
    stored as ``payload_date``.  Malformed lines keep their text, in the table of events without a type.  Tables
    of types that occur are overwritten.

    Returns a row per table and column: ``event_type, column_name, data_type, n_filled, n_rows``.
    """
    lines = read_text_lines(spark, source)
    found = T.StructType([f for f in inferred_schema(lines).fields if f.name != CORRUPT_COLUMN])
    fields = all_fields(found, T.StructType([f for f in schema.fields if f.name != CORRUPT_COLUMN]))
    kind = F.col("kind")
    elements = F.when(kind == "array", F.from_json("line", "array<string>")).when(kind != "blank", F.array("line"))
    objects = lines.withColumn("kind", line_kind(F.col("line"))).select("date", (kind == "malformed").alias("malformed"), F.explode(elements).alias("text"))
    events = objects.select(
        "date", F.when(F.col("malformed"), F.col("text")).alias(CORRUPT_COLUMN),
        F.when(~F.col("malformed"), F.from_json("text", as_text(fields))).alias("event"))

    columns = {name: (kind, value) for name, kind, value in flat_columns(fields, F.col("event")) if name != "event_type"}
    if "date" in columns:
        columns[PAYLOAD_DATE] = columns.pop("date")
    columns[CORRUPT_COLUMN] = (T.StringType(), F.col(CORRUPT_COLUMN))
    event_type = F.lower(F.trim(F.col("event")["event_type"])) if "event_type" in fields.fieldNames() else F.lit(None).cast("string")
    rows = events.select("date", F.when(event_type != "", event_type).alias("event_type"), *(v.alias(n) for n, (_, v) in columns.items()))
    copy = new_folder(spark, "typed-events")
    rows.hint("rebalance", "event_type").write.partitionBy("event_type").parquet(copy)
    rows = spark.read.schema(rows.schema).parquet(copy)

    filled = rows.groupBy("event_type").agg(F.count("*"), *(F.count(f"`{name}`") for name in columns)).collect()
    report = []
    for name, n_rows, *counts in filled:
        own = {column: n for column, n in zip(columns, counts, strict=True) if n}
        table = rows.filter(F.col("event_type").eqNullSafe(name)).select("date", "event_type", *(f"`{column}`" for column in own))
        table.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            "date").parquet(type_folder(target, name))
        report += [(name, column, columns[column][0].simpleString(), n, n_rows) for column, n in own.items()]
    return spark.createDataFrame(report, REPORT_SCHEMA)
