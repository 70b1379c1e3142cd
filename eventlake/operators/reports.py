"""Audits and summaries over event rows (parsed landing files or the loaded table).

Each function takes a DataFrame with a ``date`` column and the event columns it
names, and returns a small summary DataFrame.  All are single Spark jobs built
from built-in expressions; grouping happens map-side first (partial aggregation),
and distinct counts are done as two-level aggregations so that no group's rows are
ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.dates import happened_on
from eventlake.functions.schemas import CORRUPT_COLUMN
from eventlake.operators.sink import partition_value
from eventlake.sources.landing import decoded_path
from eventlake.sources.loaded import PARTITION_SCHEMA, _is_missing_path, _pattern, leaf_files


def field_or_null(df: DataFrame, name: str, ddl: str) -> Column:
    """Column ``name`` as type ``ddl`` (null where it does not convert), or a null column."""
    if name in df.columns:
        c = F.col(f"`{name}`")
        dt = df.schema[name].dataType
        if dt.simpleString() == ddl:
            return c.alias(name)
        if ddl == "string" and isinstance(dt, (T.StructType, T.ArrayType, T.MapType)):
            return F.to_json(c).alias(name)
        return F.expr(f"try_cast(`{name}` AS {ddl})").alias(name)
    return F.lit(None).cast(ddl).alias(name)


def event_view(df: DataFrame, spec: Sequence[tuple[str, str]]) -> DataFrame:
    """Project event rows onto ``(name, type)`` pairs.

    ``corrupt`` is the malformed-line text; ``event_type`` is text with ``''`` as null,
    the value its partition folder gives back.
    """
    cols = []
    for name, ddl in spec:
        if name == "event_type":
            cols.append(partition_value(field_or_null(df, "event_type", "string")).alias("event_type"))
        elif name == "corrupt":
            cols.append(field_or_null(df, CORRUPT_COLUMN, "string").alias("corrupt"))
        else:
            cols.append(field_or_null(df, name, ddl))
    return df.select(*cols)


def is_corrupt(df: DataFrame) -> Column:
    return F.col(CORRUPT_COLUMN).isNotNull() if CORRUPT_COLUMN in df.columns else F.lit(False)


def value_cents(value: Column) -> Column:
    """``value`` times 100, rounded half away from zero, as a whole number."""
    return F.round(value.cast("double") * 100, 0).cast("bigint")


def type_totals(df: DataFrame) -> DataFrame:
    """Per ``(date, event_type)``: ``n_events`` and ``value_cents`` (null when no value)."""
    v = field_or_null(df, "value", "double")
    return (
        df.select("date", "event_type", v)
        .groupBy("date", "event_type")
        .agg(F.count("*").alias("n_events"), F.sum(value_cents(F.col("value"))).cast("bigint").alias("value_cents"))
    )


def corrupt_counts(df: DataFrame) -> DataFrame:
    """Per day: rows parsed from well-formed lines and rows kept as malformed text."""
    bad = is_corrupt(df)
    return df.groupBy("date").agg(
        F.count_if(~bad).alias("n_good"),
        F.count_if(bad).alias("n_corrupt"),
    )


def default_partition_counts(df: DataFrame) -> DataFrame:
    """Per day: rows whose type reads back null (the default folder), and how many are malformed."""
    bad = is_corrupt(df)
    default = F.col("event_type").isNull()
    return df.groupBy("date").agg(
        F.count_if(default).alias("n_default"),
        F.count_if(default & bad).alias("n_corrupt"),
    )


def group_counts(df: DataFrame, keys: Sequence[str], name: str = "n_rows") -> DataFrame:
    """Rows per key group."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def distinct_per_group(df: DataFrame, keys: Sequence[str], item: Column, name: str) -> DataFrame:
    """Exact distinct non-null ``item`` per group, as two aggregations.

    The first aggregation collapses repeats map-side (a hot item collapses to one row
    per task), so no group is ever gathered in one task.
    """
    return (
        df.select(*keys, item.alias("__item"))
        .filter(F.col("__item").isNotNull())
        .groupBy(*keys, "__item").agg(F.lit(1).alias("__one"))
        .groupBy(*keys).agg(F.count("*").alias(name))
    )


def daily_type_users(df: DataFrame) -> DataFrame:
    """Per ``(date, event_type)``: rows and distinct users, user ids compared as text.

    Rows are first counted per (date, type, user) map-side, so a hot user collapses
    to one row per task; the second aggregation sums rows and counts users.
    """
    users = field_or_null(df, "user_id", "string")
    per_user = df.select("date", "event_type", users).groupBy("date", "event_type", "user_id").agg(
        F.count("*").alias("n"))
    return per_user.groupBy("date", "event_type").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count("user_id").alias("n_users"),
    )


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Per day, over rows with an event id: rows, distinct ids, ids seen twice or more, surplus rows."""
    ids = (
        df.select("date", field_or_null(df, "event_id", "bigint"))
        .filter(F.col("event_id").isNotNull())
        .groupBy("date", "event_id").agg(F.count("*").alias("n"))
    )
    return (
        ids.groupBy("date")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count("*").alias("n_ids"),
            F.count_if(F.col("n") > 1).alias("n_repeated_ids"),
        )
        .withColumn("n_surplus", F.col("n_rows") - F.col("n_ids"))
    )


def cross_day_duplicates(df: DataFrame) -> DataFrame:
    """Event ids whose rows lie under two or more day folders."""
    per_day = (
        df.select("date", field_or_null(df, "event_id", "bigint"))
        .filter(F.col("event_id").isNotNull())
        .groupBy("event_id", "date").agg(F.count("*").alias("n"))
    )
    return (
        per_day.groupBy("event_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_dates"),
            F.sum("n").cast("bigint").alias("n_rows"),
        )
        .filter(F.col("n_dates") >= 2)
    )


def approx_distinct_ids(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact rows with an event id and a HyperLogLog++ estimate of distinct ids.

    ``rsd`` is the relative standard deviation of the sketch; 1% keeps every day's
    estimate well inside a 5% error while merging fixed-size sketches, not ids.
    """
    eid = field_or_null(df, "event_id", "bigint")
    return (
        df.select("date", eid)
        .filter(F.col("event_id").isNotNull())
        .groupBy("date")
        .agg(F.count("*").alias("n_rows"), F.approx_count_distinct("event_id", rsd).cast("double").alias("approx_ids"))
    )


def approx_daily_users(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: a HyperLogLog++ estimate of distinct non-null users, ids compared as text."""
    return (
        df.select("date", field_or_null(df, "user_id", "string"))
        .groupBy("date")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))
    )


def first_rows(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int = 10,
               pos: str = "pos") -> DataFrame:
    """The first ``n`` rows of each partition in the given order, numbered from 1.

    ``row_number() <= n`` is planned with a per-task group limit before the shuffle,
    so each task sends at most ``n`` rows per partition key.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).filter(F.col(pos) <= n)


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 10) -> DataFrame:
    """The first ``n`` rows of each day in the given order, with their position ``pos``."""
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    return first_rows(df, ["date"], order, n)


def top_groups(counts: DataFrame, n: int, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """The ``n`` first rows of a (small, aggregated) table in a total order, numbered from 1."""
    top = counts.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(pos, F.row_number().over(w).cast("int"))


def event_lags(df: DataFrame) -> DataFrame:
    """Per ``(date, lag_days)``: well-formed rows by days between folder date and ``ts`` date.

    ``ts_day`` is the ``YYYY-MM-DD`` prefix of ``ts``; positive lags are late events,
    negative ones ahead of their folder; a missing or unreadable ``ts`` gives a null lag.
    """
    ts = field_or_null(df, "ts", "string")
    good = df.filter(~is_corrupt(df)).select("date", ts)
    ts_day = F.when(
        F.col("ts").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        F.try_to_date(F.substring("ts", 1, 10), "yyyy-MM-dd"),
    )
    return (
        good.select("date", F.datediff(F.col("date"), ts_day).cast("int").alias("lag_days"))
        .groupBy("date", "lag_days")
        .agg(F.count("*").alias("n_rows"))
    )


def leaf_rows(spark: SparkSession, target: str, days=None) -> DataFrame:
    """Rows per leaf folder of the loaded table: ``date, leaf, n_rows``.

    Counts come from Parquet metadata (no column is decoded); ``leaf`` is the folder
    name as stored, e.g. ``event_type=__HIVE_DEFAULT_PARTITION__``.
    """
    try:
        df = spark.read.schema(PARTITION_SCHEMA).option("basePath", target.rstrip("/")).parquet(_pattern(target, days))
        df.schema
    except Exception as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], "date date, leaf string, n_rows bigint")
        raise
    path = decoded_path(F.col("_metadata.file_path"))
    return (
        df.select("date", F.regexp_extract(path, r"/(event_type=[^/]*)/[^/]*$", 1).alias("leaf"))
        .groupBy("date", "leaf")
        .agg(F.count("*").alias("n_rows"))
    )


def leaves_per_day(spark: SparkSession, target: str, days=None) -> DataFrame:
    """Distinct ``event_type`` folders per day, from a listing."""
    return leaf_files(spark, target, days).groupBy("date").agg(F.countDistinct("leaf").alias("n_leaves"))


def declared_misfits(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Per day and declared field: rows of a declared-schema load whose value did not fit.

    Only rows with malformed text are examined (they are few).  A row counts for a
    field when its value is null and the text holds a value for that field that
    does not parse as the declared type; the text is parsed once per declared
    top-level field with a one-field schema, element by element for an array of
    objects (whose other, well-formed elements share the text but are not counted).
    Lines that are not JSON at all count under a null ``field_name``.
    Columns: ``date, field_name, n_rows``.
    """
    from eventlake.sources.landing import line_kind

    text = F.col(CORRUPT_COLUMN)
    kind = line_kind(text)
    opts = {"columnNameOfCorruptRecord": CORRUPT_COLUMN}
    elements = F.from_json(text, "array<string>")

    def misfit_of(one: str):
        return lambda js: F.from_json(js, one, opts).getField(CORRUPT_COLUMN).isNotNull()

    checks = []
    for f in schema.fields:
        misfit = misfit_of(f"`{f.name}` {f.dataType.simpleString()}, `{CORRUPT_COLUMN}` string")
        bad = F.when(kind == "object", misfit(text)).when(kind == "array", F.exists(elements, misfit))
        value = F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)
        checks.append(F.when(bad & value.isNull(), F.lit(f.name)))
    rows = df.filter(text.isNotNull()).select("date", kind.alias("kind"), F.array(*checks).alias("fields"))
    misfits = rows.filter(F.col("kind") != "malformed").select(
        "date", F.explode(F.filter("fields", lambda x: x.isNotNull())).alias("field_name"))
    broken = rows.filter(F.col("kind") == "malformed").select("date", F.lit(None).cast("string").alias("field_name"))
    return misfits.unionByName(broken).groupBy("date", "field_name").agg(F.count("*").alias("n_rows"))


def weekly_retention(df: DataFrame) -> DataFrame:
    """Of the users first active in a week, how many were active in each later week.

    An event counts for the day that its ``ts`` begins with, or its folder's.  Weeks begin on Monday.  Returns
    ``cohort_week, active_week, n_users, cohort_size``; rows without a user are left out.
    """
    user, ts = field_or_null(df, "user_id", "string"), field_or_null(df, "ts", "string")
    active = df.select(user, ts, "date").filter(F.col("user_id").isNotNull()).select(
        "user_id", F.date_trunc("week", happened_on(F.col("ts"), F.col("date"))).cast("date").alias("active_week")).distinct()
    # A user has one row a week by now, so no window is large.
    cohorts = active.withColumn("cohort_week", F.min("active_week").over(Window.partitionBy("user_id")))
    counts = cohorts.groupBy("cohort_week", "active_week").agg(F.count("*").alias("n_users"))
    return counts.withColumn("cohort_size", F.max("n_users").over(Window.partitionBy("cohort_week")))
