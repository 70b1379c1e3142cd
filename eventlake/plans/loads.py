"""Load jobs: landing-area day folders into the partitioned Parquet table.

Every job takes the caller's ``SparkSession``, a landing root and a target root.

* :func:`load_window` backfills a window ``(end_date, lookback_days)`` in one scan
  and one append.  All days share one inferred (or declared) column set.  By default
  a window with a day that has no folder or no lines fails before anything is
  written, naming every such day; ``on_missing='skip'`` loads the rest instead.
* :func:`load_day` is the single-day job with a text date argument.
* :func:`load_days_sequentially` is the plain per-day loop: each day inferred
  and committed on its own, oldest first.
* :func:`reload_days` replaces whole days, so repeating it changes nothing.
* :func:`load_pending` loads the days the landing area has and the target lacks.
* :func:`repair_days` reloads the days whose loaded row counts lag their source.

Only day lists, day statuses and schemas reach the driver; event rows never do.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.dates import require_day, window_days
from eventlake.functions.schemas import CORRUPT_COLUMN
from eventlake.functions.threads import in_parallel
from eventlake.operators.sink import append_to_day, replace_day, write_events
from eventlake.sources.landing import (
    MissingDaysError, day_statuses, joined_line_files, list_files, read_events, read_files, read_plain_files)
from eventlake.sources.loaded import leaf_counts, loaded_days


@dataclass
class LoadReport:
    """What a load did: days written, days skipped with their reason, and the target."""

    target: str
    loaded: list[date] = field(default_factory=list)
    skipped: list[tuple[date, str]] = field(default_factory=list)


def check_days(spark: SparkSession, source: str, days: Sequence[date]) -> tuple[list[date], list[tuple[date, str]]]:
    """Split ``days`` into loadable ones and ``(day, reason)`` for the others."""
    if not days:
        return [], []
    st = day_statuses(spark, source, days)
    status = {d: v[2] for d, v in st.items()}
    ok = [d for d in sorted(set(days)) if status.get(d) == "ok"]
    bad = [(d, status.get(d, "absent")) for d in sorted(set(days)) if status.get(d) != "ok"]
    return ok, bad


def load_days(spark: SparkSession, source: str, target: str, days: Sequence[date],
              schema: T.StructType | None = None, on_missing: str = "error",
              rebalance: bool = True) -> LoadReport:
    """Append the given days in one scan and one write (see module docs)."""
    if on_missing not in ("error", "skip"):
        raise ValueError("on_missing must be 'error' or 'skip'")
    ok, bad = check_days(spark, source, days)
    if bad and on_missing == "error":
        raise MissingDaysError(bad)
    report = LoadReport(target=target, loaded=ok, skipped=bad)
    if ok:
        write_events(read_events(spark, source, ok, schema), target, mode="append", rebalance=rebalance)
    return report


def load_window(spark: SparkSession, source: str, target: str, end_date: str | date,
                lookback_days: int | None, schema: T.StructType | None = None,
                on_missing: str = "error", rebalance: bool = True) -> LoadReport:
    """Backfill the window ending ``end_date`` and reaching ``lookback_days`` back, both ends in."""
    return load_days(spark, source, target, window_days(end_date, lookback_days), schema, on_missing, rebalance)


def load_day(spark: SparkSession, source: str, target: str, day: str | date,
             schema: T.StructType | None = None) -> LoadReport:
    """The submitted single-day job: ``day`` is ``Y-M-D`` text, zero padding optional."""
    return load_days(spark, source, target, [require_day(day)], schema, on_missing="error")


def load_days_sequentially(spark: SparkSession, source: str, target: str, days: Sequence[date],
                           on_missing: str = "error") -> LoadReport:
    """Load day by day, oldest first: each day's types inferred from that day alone.

    Each day is its own read and its own commit, so days can be stored with
    different column types; read them back with ``read_loaded(..., reconcile=True)``.
    """
    ok, bad = check_days(spark, source, days)
    if bad and on_missing == "error":
        raise MissingDaysError(bad)
    for d in ok:
        load_days(spark, source, target, [d])
    return LoadReport(target=target, loaded=ok, skipped=bad)


def reload_days(spark: SparkSession, source: str, target: str, days: Sequence[date],
                schema: T.StructType | None = None) -> LoadReport:
    """Replace each given day that has lines with what its folder gives now.

    The days are parsed in one scan with one shared column set; each day folder of
    the target is then overwritten as a whole, every ``event_type`` folder included,
    so a repeated run leaves the same table.  Days without lines are left alone.  Each day is
    written from its own files only, and several at a time, as one day seldom keeps a cluster busy.
    """
    ok, bad = check_days(spark, source, days)
    if ok:
        events = read_events(spark, source, ok, schema)
        in_parallel(spark, lambda d: replace_day(events, target, d), ok)
    return LoadReport(target=target, loaded=ok, skipped=bad)


def pending_days(spark: SparkSession, source: str, target: str, days: Sequence[date]) -> list[date]:
    """Days with lines in the landing area and no data under them in the target."""
    ok, _ = check_days(spark, source, days)
    done = set(loaded_days(spark, target, ok))
    return [d for d in ok if d not in done]


def load_pending(spark: SparkSession, source: str, target: str, end_date: str | date,
                 lookback_days: int | None, schema: T.StructType | None = None) -> LoadReport:
    """Catch-up load: append, in one write, the window's days that the target lacks."""
    days = window_days(end_date, lookback_days)
    todo = pending_days(spark, source, target, days)
    if todo:
        load_days(spark, source, target, todo, schema)
    return LoadReport(target=target, loaded=todo, skipped=[])


def source_counts(events: DataFrame) -> DataFrame:
    """Rows per day of parsed landing events."""
    return events.groupBy("date").agg(F.count("*").alias("source_rows"))


def day_count_gaps(spark: SparkSession, source: str, target: str, days: Sequence[date]) -> DataFrame:
    """Per requested day: rows its folder gives now and rows the target holds."""
    ok, _ = check_days(spark, source, days)
    calendar = spark.createDataFrame([(d,) for d in sorted(set(days))], "date date")
    src = source_counts(read_events(spark, source, ok).select("date", "event_type", CORRUPT_COLUMN)) if ok else \
        spark.createDataFrame([], "date date, source_rows bigint")
    loaded = leaf_counts(spark, target, days).groupBy("date").agg(F.sum("n_rows").alias("loaded_rows"))
    return (
        calendar.join(src, "date", "left")
        .join(loaded, "date", "left")
        .select(
            "date",
            F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
            F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
        )
    )


def repair_days(spark: SparkSession, source: str, target: str, days: Sequence[date]) -> DataFrame:
    """Reload exactly the days whose loaded row count differs from their source count.

    Returns ``date, rows_before, rows_after, repaired`` per requested day; a day whose
    folder has gone from the source can't be repaired and keeps its rows.  The
    comparison is materialised before any day is replaced.
    """
    before = day_count_gaps(spark, source, target, days).collect()
    stale = [r["date"] for r in before if r["source_rows"] != r["loaded_rows"]]
    reloaded = set(reload_days(spark, source, target, stale).loaded)
    after = {r["date"]: r["n"] for r in
             leaf_counts(spark, target, days).groupBy("date").agg(F.sum("n_rows").alias("n")).collect()}
    rows = [(r["date"], r["loaded_rows"], int(after.get(r["date"], 0) or 0), r["date"] in reloaded) for r in before]
    return spark.createDataFrame(rows, "date date, rows_before bigint, rows_after bigint, repaired boolean")


def load_files_one_by_one(spark: SparkSession, source: str, target: str, days: Sequence[date],
                          schema: T.StructType | None = None) -> LoadReport:
    """Append every landed file of ``days`` as its own load, as a per-file feed would.

    Each file's types are inferred from that file alone (unless ``schema`` is given),
    so leaves collect one small file per load; see ``eventlake.plans.compact``.  Days are loaded
    side by side, the files of a day one after the other: two appends may not share an output folder.
    """
    ok, bad = check_days(spark, source, days)
    listed = list_files(spark, source, ok).filter(F.col("length") > 0).orderBy("date", "file_path").collect()
    joined = joined_line_files(spark, source, ok)
    per_day: dict[date, list[Row]] = {}
    for file in listed:
        per_day.setdefault(file["date"], []).append(file)

    def load_files_of(day: date) -> None:
        for file in per_day[day]:
            read = read_files if file["file_path"] in joined else read_plain_files
            append_to_day(read(spark, [file["path"]], schema), target, day)

    in_parallel(spark, load_files_of, per_day)
    return LoadReport(target=target, loaded=ok, skipped=bad)
