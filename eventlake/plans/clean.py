"""A clean table of events: each one once, as last delivered, under the day that it happened.

The landing area keeps every delivery of an event: repeats in a file, copied files, lines sent again on the next
day, corrections.  :func:`clean_events` keeps the last one whole.  Deliveries are ordered by when
their file landed, then by file path, then by their place in the file.  The order is taken from the scan itself: a
text split knows where in the file it begins, and its rows come in order.  So neither the order in which
Spark reads the files nor the number of tasks matters.

Only one delivery of each event and task is shuffled, as text; types are given after the choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.dates import happened_on
from eventlake.operators.sink import partition_value
from eventlake.sources.landing import (
    PAYLOAD_DATE, decoded_path, folder_date, infer_schema, landed_days, line_kind, relative_path,
)

CLEAN_PARTITIONS = ("event_day", "event_type")
REJECT_SCHEMA = "date date, file_path string, reason string, text string"
_ID = "event_id bigint"


def deliveries(spark: SparkSession, source: str, files: DataFrame) -> DataFrame:
    """One row per delivered object and per malformed line: ``date, file_path, place, kind, event_id, text``.

    ``place`` sorts by delivery.  ``files`` (``file_path, landed_at``) tells when files landed; one that it
    lacks counts as the earliest.  ``event_id`` is null where the object has no whole number there.
    """
    path = F.col("_metadata.file_path")
    lines = spark.read.text(f"{source.rstrip('/')}/date=*").select(
        folder_date(path).alias("date"), relative_path(decoded_path(path)).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    ).withColumn("kind", line_kind(F.col("line"))).filter("kind != 'blank'")
    landed = files.groupBy(F.col("file_path").alias("landed_file")).agg(F.max("landed_at").alias("landed_at"))
    lines = lines.join(landed, F.col("file_path") == F.col("landed_file"), "left")
    elements = F.when(F.col("kind") == "array", F.from_json("line", "array<string>")).otherwise(F.array("line"))
    objects = lines.select("date", "file_path", "landed_at", "block", "row", "kind", F.posexplode(elements).alias("element", "text"))
    return objects.select(
        "date", "file_path", F.struct("landed_at", "file_path", "block", "row", "element").alias("place"), "kind",
        F.when(F.col("kind") != "malformed", F.from_json("text", _ID)["event_id"]).alias("event_id"), "text",
    )


def last_deliveries(delivered: DataFrame) -> DataFrame:
    """The last delivery of each event: ``event_id, date, text``."""
    last = F.max_by(F.struct("date", "text"), "place").alias("last")
    return delivered.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(last).select("event_id", "last.*")


def clean_events(spark: SparkSession, source: str, files: DataFrame, target: str, rejects: str,
                 schema: T.StructType | None = None) -> None:
    """Write each event of the landing area once under ``target/event_day=/event_type=``, all else to ``rejects``.

    The whole last delivery is kept, its nulls included.  ``event_day`` is the day that ``ts`` begins with, or the
    folder's.  All fields keep the types of ``schema``, or those inferred over the whole landing area; a payload
    field named ``date`` is stored as ``payload_date`` and ``date`` is the folder of the last delivery.
    Malformed lines and objects without a whole-number ``event_id`` go to ``rejects`` (``date, file_path, reason,
    text``).  Both folders are overwritten, so the job can be repeated.
    """
    schema = schema or infer_schema(spark, source, landed_days(spark, source))
    types = {f.name: f.dataType for f in schema.fields if f.name != "_corrupt_record"}
    types |= {"event_id": T.LongType(), "event_type": T.StringType(), "ts": T.StringType()}
    delivered = deliveries(spark, source, files)
    event = F.from_json("text", T.StructType([T.StructField(name, kind) for name, kind in types.items()]))
    named = [F.col("event")[name].alias(PAYLOAD_DATE if name == "date" else name) for name in types if name != "event_type"]
    rows = last_deliveries(delivered).select("date", event.alias("event")).select(
        happened_on(F.col("event.ts"), F.col("date")).alias("event_day"),
        partition_value(F.col("event.event_type")).alias("event_type"), "date", *named)
    rows.hint("rebalance", *CLEAN_PARTITIONS).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").partitionBy(*CLEAN_PARTITIONS).parquet(target)
    reason = F.when(F.col("kind") == "malformed", "malformed").otherwise("no event id")
    delivered.filter(F.col("event_id").isNull()).select("date", "file_path", reason.alias("reason"), "text").write.mode(
        "overwrite").parquet(rejects)


def read_clean(spark: SparkSession, target: str) -> DataFrame:
    """The clean table, with ``event_type`` as text whatever its values look like."""
    data = [f for f in spark.read.parquet(target).schema.fields if f.name not in CLEAN_PARTITIONS]
    keys = [T.StructField("event_day", T.DateType()), T.StructField("event_type", T.StringType())]
    return spark.read.schema(T.StructType(data + keys)).parquet(target)
