"""Hand-triggered load requests: validation, calendars and replay.

A request names an action (``load_day``, ``load_window``, ``reload_days`` or
``load_pending``), an end date typed by hand and a lookback.  Validation and the
calendar of covered days are plain column expressions over the request table;
replay runs the requested jobs in order against one target.

Tables are read from a folder holding ``<name>.parquet`` files.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventlake.functions.dates import expand_requests, parse_day, validate_requests, window_days
from eventlake.operators.sink import write_events
from eventlake.plans.loads import check_days, load_days, pending_days, reload_days
from eventlake.sources.landing import read_events


# Reference SQL (DuckDB, over the load_requests table) for request_validation and
# date_window: a strict Y-M-D end date naming a real day, lookback null as 0.
REQUEST_VALIDATION_SQL = r"""
WITH p AS (
  SELECT request_id, coalesce(lookback_days, 0) AS lookback,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_day
  FROM load_requests)
SELECT request_id, end_day IS NOT NULL AS valid,
       CASE WHEN end_day IS NOT NULL THEN CAST(end_day - lookback AS DATE) END AS start_day,
       end_day,
       CASE WHEN end_day IS NOT NULL THEN CAST(greatest(lookback + 1, 0) AS INTEGER) END AS n_days
FROM p
"""

DATE_WINDOW_SQL = r"""
WITH p AS (
  SELECT request_id, coalesce(lookback_days, 0) AS lookback,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_day
  FROM load_requests)
SELECT request_id, CAST(unnest(generate_series(end_day - lookback, end_day, INTERVAL 1 DAY)) AS DATE) AS day
FROM p WHERE end_day IS NOT NULL AND lookback >= 0
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def request_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Per load request: whether its end date is valid and the window it would cover."""
    v = validate_requests(read_table(spark, tables, "load_requests"))
    return v.select("request_id", "valid", "start_day", "end_day", "n_days")


def date_window(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (request, calendar day) covered by each valid load request."""
    return expand_requests(read_table(spark, tables, "load_requests")).select("request_id", "day")


@dataclass
class RunOutcome:
    """What one request did: ``invalid``, ``empty_window``, ``refused``, ``appended``,
    ``replaced`` or ``caught_up``; the days it wrote; the days that stopped it."""

    outcome: str
    days_written: list[date] = field(default_factory=list)
    missing: list[tuple[date, str]] = field(default_factory=list)


def run_request(spark: SparkSession, source: str, target: str, action: str, end_date: str | None,
                lookback_days: int | None) -> RunOutcome:
    """Run one request against ``target`` and say what happened.

    ``load_day`` and ``load_window`` append every covered day but write nothing when
    a covered day has no lines; ``reload_days`` replaces each covered day that has
    lines; ``load_pending`` appends covered days with lines that the target lacks.
    An invalid end date does nothing.
    """
    end = parse_day(end_date)
    if end is None:
        return RunOutcome("invalid")
    lookback = 0 if action == "load_day" or lookback_days is None else int(lookback_days)
    days = window_days(end, lookback)
    if not days:
        return RunOutcome("empty_window")
    if action in ("load_day", "load_window"):
        ok, bad = check_days(spark, source, days)
        if bad:
            return RunOutcome("refused", missing=bad)
        load_days(spark, source, target, ok)
        return RunOutcome("appended", ok)
    if action == "reload_days":
        rep = reload_days(spark, source, target, days)
        return RunOutcome("replaced", rep.loaded, rep.skipped)
    if action == "load_pending":
        todo = pending_days(spark, source, target, days)
        if todo:
            load_days(spark, source, target, todo)
        return RunOutcome("caught_up", todo)
    raise ValueError(f"unknown action {action!r}")


REPLAY_LOG_DDL = ("request_id bigint, requested_at timestamp_ntz, action string, attempt int, outcome string, "
                  "days_written int, first_day date, last_day date, missing_days string")


def replay_requests(spark: SparkSession, requests: DataFrame, source: str, target: str) -> DataFrame:
    """Run every request in ``requested_at`` order (retries are runs too) against ``target``.

    The request table is a run log of a few rows, read to the driver to schedule
    the jobs; each job then runs on the cluster.  Returns one row per request with
    its outcome (see :data:`REPLAY_LOG_DDL`).
    """
    log = []
    for r in requests.orderBy("requested_at", "request_id").collect():
        res = run_request(spark, source, target, r["action"], r["end_date"], r["lookback_days"])
        written = sorted(res.days_written)
        missing = ", ".join(f"{d.isoformat()} ({why})" for d, why in res.missing) or None
        log.append((r["request_id"], r["requested_at"], r["action"], r["attempt"], res.outcome, len(written),
                    written[0] if written else None, written[-1] if written else None, missing))
    return spark.createDataFrame(log, REPLAY_LOG_DDL)


def requested_days(requests: DataFrame) -> DataFrame:
    """Distinct calendar days that any valid request covers."""
    return expand_requests(requests).select("day").distinct()

