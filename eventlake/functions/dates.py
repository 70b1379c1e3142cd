"""Load-window arithmetic: parse a day argument, expand an end date and a lookback.

A window ``(end_date, lookback_days)`` covers every calendar day from ``end_date -
lookback_days`` through ``end_date``, both ends included: 7 gives eight days, 0 one
day and a negative lookback none.  Day arguments are strict ``Y-M-D`` text (four
digit year, one or two digit month and day) naming a real date.

The Python helpers serve job arguments (a handful of values on the driver); the
column helpers do the same for whole tables of load requests inside Spark.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_ARGUMENT = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")
DAY_ARGUMENT_SQL = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_day(text: str | date | None) -> date | None:
    """The date named by ``text``, or None when it is not a strict real ``Y-M-D`` date."""
    if isinstance(text, datetime):
        return text.date()
    if isinstance(text, date):
        return text
    if text is None:
        return None
    m = DAY_ARGUMENT.fullmatch(text)
    if not m:
        return None
    try:
        return date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def require_day(text: str | date | None) -> date:
    """Like :func:`parse_day` but raises ``ValueError`` on a bad argument."""
    d = parse_day(text)
    if d is None:
        raise ValueError(f"not a year-month-day date: {text!r}")
    return d


def window_days(end_date: str | date, lookback_days: int | None) -> list[date]:
    """The calendar days of a window, oldest first; empty for a negative lookback."""
    end = require_day(end_date)
    lookback = 0 if lookback_days is None else int(lookback_days)
    return [end - timedelta(days=k) for k in range(lookback, -1, -1)]


def day_folder(day: date) -> str:
    """The folder name of a day partition, ``date=YYYY-MM-DD``."""
    return f"date={day.isoformat()}"


def calendar(spark, end_date: str | date, lookback_days: int | None) -> DataFrame:
    """The window as a one-column ``day`` DataFrame, oldest first; empty for a negative lookback."""
    end = require_day(end_date)
    n = max((0 if lookback_days is None else int(lookback_days)) + 1, 0)
    return spark.range(n).select(F.date_sub(F.lit(end), (F.lit(n - 1) - F.col("id")).cast("int")).alias("day"))


def parsed_day(col: Column) -> Column:
    """Spark column: the date named by a strict ``Y-M-D`` text column, else null."""
    return F.when(
        col.rlike(DAY_ARGUMENT_SQL),
        F.try_to_date(col, "y-M-d"),
    )


def happened_on(ts: Column, folder: Column) -> Column:
    """The day that a timestamp text begins with, or the folder's where it begins with no valid date."""
    day = F.substring(ts, 1, 10)
    return F.coalesce(F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(day, "yyyy-MM-dd")), folder)


def validate_requests(requests: DataFrame, end_col: str = "end_date",
                      lookback_col: str = "lookback_days") -> DataFrame:
    """Add ``valid, start_day, end_day, n_days`` to each load request.

    Invalid end dates give ``valid = false`` and null window columns; a negative
    lookback is valid but covers no day (``n_days = 0``).
    """
    end_day = parsed_day(F.col(end_col))
    lookback = F.coalesce(F.col(lookback_col).cast("int"), F.lit(0))
    valid = end_day.isNotNull()
    return requests.select(
        "*",
        valid.alias("valid"),
        F.when(valid, F.date_sub(end_day, lookback)).alias("start_day"),
        F.when(valid, end_day).alias("end_day"),
        F.when(valid, F.greatest(lookback + 1, F.lit(0))).cast("int").alias("n_days"),
    )


def expand_requests(requests: DataFrame, key_col: str = "request_id", end_col: str = "end_date",
                    lookback_col: str = "lookback_days") -> DataFrame:
    """One row per (request, covered day): the calendar of every valid request."""
    v = validate_requests(requests, end_col, lookback_col).filter(F.col("n_days") > 0)
    return v.select(
        F.col(key_col),
        F.explode(F.sequence(F.col("start_day"), F.col("end_day"), F.expr("INTERVAL 1 DAY"))).alias("day"),
    )
