"""The partitioned Parquet sink: ``<target>/date=YYYY-MM-DD/event_type=VALUE/*.parquet``.

Rows are routed by their folder date and event type.  Spark's partition-value rules
apply: a null or empty ``event_type`` (and every malformed row, which has none)
lands in ``event_type=__HIVE_DEFAULT_PARTITION__``; reserved characters are
percent-escaped in folder names (``/`` as ``%2F``, ``=`` as ``%3D``, ``%`` as
``%25``); case, spaces and non-ASCII letters are kept.

Before writing, rows are rebalanced on the two partition keys so each
leaf folder gets few files instead of one per input task and type; adaptive
execution splits an oversized leaf (one hot event type) into several
advisory-sized files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.dates import day_folder

PARTITION_COLUMNS = ("date", "event_type")


def partition_value(col: Column) -> Column:
    """A value as its partition folder gives it back: text, with ``''`` read as null."""
    text = col.cast("string")
    return F.when(text != "", text)


def with_event_type(df: DataFrame) -> DataFrame:
    """The rows with an ``event_type``, null if they have no such column."""
    if "event_type" not in df.columns:
        df = df.withColumn("event_type", F.lit(None).cast("string"))
    return df


def write_events(df: DataFrame, target: str, mode: str = "append", rebalance: bool = True) -> None:
    """Append (or write with ``mode``) rows under ``date=/event_type=`` folders of ``target``.

    Append keeps what the target holds, so loading a day twice doubles its rows.
    """
    out = with_event_type(df)
    if rebalance:
        out = out.hint("rebalance", *PARTITION_COLUMNS)
    out.write.mode(mode).partitionBy(*PARTITION_COLUMNS).parquet(target)


def append_to_day(df: DataFrame, target: str, day: date) -> None:
    """Append rows that are all of ``day`` to its folder; appends to other days may run at the same time."""
    with_event_type(df).drop("date").write.mode("append").partitionBy("event_type").parquet(
        f"{target.rstrip('/')}/{day_folder(day)}")


def replace_day(df: DataFrame, target: str, day: date, rebalance: bool = True) -> None:
    """Replace the whole folder ``date=<day>`` of ``target`` with the rows of ``df`` for that day.

    Every ``event_type`` folder of the day is replaced, including ones the new rows no
    longer have; other days are not touched.  Running it again gives the same folder.
    """
    out = with_event_type(df).filter(F.col("date") == F.lit(day)).drop("date")
    if rebalance:
        out = out.hint("rebalance", "event_type")
    # Static, whatever the session says: event types that the day no longer has must go.
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("event_type").parquet(f"{target.rstrip('/')}/{day_folder(day)}")
