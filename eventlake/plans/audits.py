"""Audits that compare the landing area with the loaded table.

* :func:`load_manifest`: per day, rows the source folder gives and rows loaded.
* :func:`type_manifest`: the same per ``(date, event_type)``.
* :func:`verify_days`: per day, the source and the target compared as multisets of
  whole rows (every field, nested ones and malformed text included).
* :func:`stored_types`: per day, the stored type of chosen columns.

Source rows are parsed from the day folders the way a load would parse them; the
target side reads Parquet metadata for counts, so counting loaded rows decodes no
column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.schemas import CORRUPT_COLUMN, conform, reconcile, type_name
from eventlake.operators.sink import partition_value
from eventlake.plans.loads import check_days
from eventlake.sources.landing import PAYLOAD_DATE, infer_schema, read_events
from eventlake.sources.loaded import data_schema, leaf_counts, read_loaded


EVENT_TYPE_ONLY = T.StructType([T.StructField("event_type", T.StringType())])


def stored_event_type(df: DataFrame) -> DataFrame:
    """``event_type`` as the partition folder keeps it: text, with ``''`` becoming null."""
    return df.withColumn("event_type", partition_value(F.col("event_type")))


def _calendar(spark: SparkSession, days: Sequence[date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in sorted(set(days))], "date date")


def _source(spark: SparkSession, source: str, days: Sequence[date]) -> DataFrame | None:
    """Day and event type of the source rows, in one pass: with a declared field, no types are inferred."""
    ok, _ = check_days(spark, source, days)
    return stored_event_type(read_events(spark, source, ok, EVENT_TYPE_ONLY)) if ok else None


def _source_as_stored(spark: SparkSession, source: str, target: str, days: Sequence[date]) -> list[DataFrame]:
    """Source rows with all their fields, plain values parsed with the type that the target has for their day.

    Days that share a stored schema are read together.
    """
    groups: dict[str, tuple[dict[str, T.DataType], list[date]]] = {}
    for day in check_days(spark, source, days)[0]:
        stored = data_schema(spark, target, [day], merge=True) or T.StructType()
        # The table keeps a field named date under another name.
        types = {"date" if f.name == PAYLOAD_DATE else f.name: f.dataType for f in stored}
        groups.setdefault(stored.json(), (types, []))[1].append(day)
    parts = []
    for types, group in groups.values():
        fields = []
        for f in infer_schema(spark, source, group):
            nested = isinstance(f.dataType, (T.StructType, T.ArrayType))
            fields.append(f if nested else T.StructField(f.name, types.get(f.name, f.dataType)))
        parts.append(stored_event_type(read_events(spark, source, group, T.StructType(fields))))
    return parts


def load_manifest(spark: SparkSession, source: str, target: str, days: Sequence[date]) -> DataFrame:
    """Per day: ``partition_dir``, ``source_rows`` (0 without lines) and ``loaded_rows``."""
    src = _source(spark, source, days)
    src_counts = (
        src.select("date", "event_type", CORRUPT_COLUMN).groupBy("date").agg(F.count("*").alias("source_rows"))
        if src is not None else spark.createDataFrame([], "date date, source_rows bigint")
    )
    loaded = leaf_counts(spark, target, days).groupBy("date").agg(F.sum("n_rows").alias("loaded_rows"))
    return (
        _calendar(spark, days)
        .join(src_counts, "date", "left")
        .join(loaded, "date", "left")
        .select(
            "date",
            F.concat(F.lit("date="), F.date_format("date", "yyyy-MM-dd")).alias("partition_dir"),
            F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
            F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
        )
    )


def type_manifest(spark: SparkSession, source: str, target: str, days: Sequence[date]) -> DataFrame:
    """Per ``(date, event_type)`` on either side: source, loaded and missing rows."""
    src = _source(spark, source, days)
    s = (
        src.select("date", "event_type", CORRUPT_COLUMN).groupBy("date", "event_type")
        .agg(F.count("*").alias("source_rows"))
        if src is not None else spark.createDataFrame([], "date date, event_type string, source_rows bigint")
    ).alias("s")
    t = leaf_counts(spark, target, days).withColumnRenamed("n_rows", "loaded_rows").alias("t")
    cond = (F.col("s.date") == F.col("t.date")) & F.col("s.event_type").eqNullSafe(F.col("t.event_type"))
    j = s.join(t, cond, "full")
    return j.select(
        F.coalesce("s.date", "t.date").alias("date"),
        F.when(F.col("s.date").isNotNull(), F.col("s.event_type")).otherwise(F.col("t.event_type")).alias("event_type"),
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
    ).withColumn("missing_rows", F.col("source_rows") - F.col("loaded_rows"))


def _fingerprints(df: DataFrame, schema, side: str) -> DataFrame:
    body = conform(df, schema, keep=["date", "event_type"])
    cols = [c for c in body.columns if c != "date"]
    key = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols])), 256)
    return body.select("date", key.alias("row_key")).groupBy("date", "row_key").agg(F.count("*").alias(side))


def verify_days(spark: SparkSession, source: str, target: str, days: Sequence[date]) -> DataFrame:
    """Per day: ``source_rows, loaded_rows, missing_rows, extra_rows`` as multisets of rows.

    Source lines are parsed with the types that their day is stored with, so that days loaded
    apart compare equal.  Both sides are widened to one schema, each row is reduced to a SHA-256 digest
    of its canonical JSON text, and per-day digests are counted on each side; only
    digests and counts are shuffled, not the rows themselves.
    """
    cal = _calendar(spark, days)
    parts = _source_as_stored(spark, source, target, days)
    tgt = read_loaded(spark, target, days, reconcile=True)
    wide = reconcile(df.drop("date", "event_type").schema for df in [*parts, tgt])
    t = _fingerprints(tgt, wide, "t")
    s = spark.createDataFrame([], "date date, row_key string, s bigint")
    for part in parts:
        s = s.union(_fingerprints(part, wide, "s"))
    both = s.join(t, ["date", "row_key"], "full").select(
        "date",
        F.coalesce("s", F.lit(0)).alias("s"),
        F.coalesce("t", F.lit(0)).alias("t"),
    )
    per_day = both.groupBy("date").agg(
        F.sum("s").alias("source_rows"),
        F.sum("t").alias("loaded_rows"),
        F.sum(F.greatest(F.col("s") - F.col("t"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("t") - F.col("s"), F.lit(0))).alias("extra_rows"),
    )
    return cal.join(per_day, "date", "left").select(
        "date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ("source_rows", "loaded_rows", "missing_rows", "extra_rows")]
    )


def stored_types(spark: SparkSession, target: str, days: Sequence[date], columns: Sequence[str]) -> DataFrame:
    """Per loaded day: ``n_rows`` and the stored type of each of ``columns`` (``<col>_type``).

    Reads one schema per day from Parquet footers; the day list is short.
    """
    counts = {r["date"]: r["n"] for r in
              leaf_counts(spark, target, days).groupBy("date").agg(F.sum("n_rows").alias("n")).collect()}
    rows = []
    for d in sorted(set(days)):
        schema = data_schema(spark, target, [d], merge=True)
        types = {f.name: type_name(f.dataType) for f in schema.fields} if schema is not None else {}
        rows.append((d, int(counts.get(d, 0) or 0), *[types.get(c) for c in columns]))
    ddl = "date date, n_rows bigint, " + ", ".join(f"`{c}_type` string" for c in columns)
    return spark.createDataFrame(rows, ddl)

