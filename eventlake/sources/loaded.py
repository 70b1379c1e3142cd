"""Reading the loaded table back.

Partition values are declared, not inferred: ``date`` is a date and ``event_type``
always text, so a type written ``404`` stays ``'404'`` and a leaf folder named with
a leading space keeps it.  Only ``__HIVE_DEFAULT_PARTITION__`` reads back as null,
which is where null, absent and empty types (and malformed rows) were written.

Reads are pruned by path: the requested days become a glob over day folders, and an
event-type filter on the partition column prunes leaf folders, so no other folder's
files are opened.

A table loaded one day at a time can hold different column types per day (JSON
inference runs per load).  :func:`read_loaded` first merges the stored footers
(columns added over time are unioned); only when two days disagree on a column's
type does it read each group of days that share a schema with that schema, then
widen all groups to one column set (see :func:`eventlake.functions.schemas.widen`).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.dates import day_folder
from eventlake.functions.schemas import conform, reconcile as reconcile_schemas
from eventlake.sources.landing import _is_missing_path, days_glob, decoded_path

PARTITION_SCHEMA = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("event_type", T.StringType(), True),
])
PARTITION_NAMES = ("date", "event_type")
LEAF_FILE_SCHEMA = "date date, leaf string, path string, length bigint"
_LEAF_RE = r"/(event_type=[^/]*)/[^/]*$"
_DAY_RE = r"/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def _pattern(target: str, days: Sequence[date] | None) -> str:
    return target.rstrip("/") if days is None else days_glob(target, days)


def _full_schema(data: T.StructType) -> T.StructType:
    fields = [f for f in data.fields if f.name not in PARTITION_NAMES]
    return T.StructType(fields + list(PARTITION_SCHEMA.fields))


def leaf_folders(spark: SparkSession, target: str, days: Sequence[date] | None, event_types: Sequence[str]) -> list[str]:
    """The stored folders of the given types, of ``days`` or all, from a listing."""
    found = leaf_files(spark, target, days).filter(leaf_value(F.col("leaf")).isin(list(event_types))).select("date", "leaf").distinct()
    return sorted(f"{target.rstrip('/')}/{day_folder(r['date'])}/{r['leaf']}" for r in found.collect())


def data_schema(spark: SparkSession, target: str, days: Sequence[date] | None = None,
                merge: bool = False) -> T.StructType | None:
    """Stored (non-partition) columns of the table, or None when nothing is stored."""
    if days is not None and len(days) == 0:
        return None
    return _stored_schema(spark, target, [_pattern(target, days)], merge)


def _stored_schema(spark: SparkSession, target: str, paths: Sequence[str], merge: bool) -> T.StructType | None:
    try:
        df = (
            spark.read.option("basePath", target.rstrip("/"))
            .option("mergeSchema", str(merge).lower())
            .parquet(*paths)
        )
        schema = df.schema
    except AnalysisException as err:
        if _is_missing_path(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return T.StructType([f for f in schema.fields if f.name not in PARTITION_NAMES])


def _read(spark: SparkSession, target: str, schema: T.StructType, paths) -> DataFrame:
    return spark.read.schema(schema).option("basePath", target.rstrip("/")).parquet(*paths)


def read_loaded(spark: SparkSession, target: str, days: Sequence[date] | None = None,
                event_types: Sequence[str] | None = None, reconcile: bool | None = None,
                schema: T.StructType | None = None) -> DataFrame:
    """Rows of the loaded table, with ``date`` and ``event_type`` partition columns.

    ``days`` limits the read to those day folders; ``event_types`` keeps exactly
    those type values (case and spaces matter); no file of another type is opened,
    unless days were stored with conflicting types.
    ``schema`` fixes the stored columns.  Otherwise the stored schemas are merged
    (columns added over time are unioned); when days were stored with conflicting
    types (``reconcile=None`` detects it, ``True`` forces it) each group of days is
    read with its own schema and all are widened to one column set.
    """
    paths = [_pattern(target, days)]
    if event_types is not None:
        paths = leaf_folders(spark, target, days, event_types) or paths
    if schema is None and reconcile is None:
        try:
            schema = None if days is not None and len(days) == 0 else _stored_schema(spark, target, paths, merge=True)
        except Exception as err:  # a Py4JJavaError wrapping the SparkException
            if "CANNOT_MERGE_SCHEMAS" not in str(err):
                raise
            reconcile = True
        if schema is None and not reconcile:
            return spark.createDataFrame([], _full_schema(T.StructType()))
    if reconcile and schema is None:
        df = _read_reconciled(spark, target, days)
    else:
        data = schema if schema is not None else data_schema(spark, target, days)
        if data is None:
            return spark.createDataFrame([], _full_schema(T.StructType()))
        full = _full_schema(data)
        try:
            df = _read(spark, target, full, paths)
            df.schema
        except AnalysisException as err:
            if _is_missing_path(err):
                return spark.createDataFrame([], full)
            raise
    if event_types is not None:
        df = df.filter(F.col("event_type").isin(list(event_types)))
    return df


def _read_reconciled(spark: SparkSession, target: str, days: Sequence[date] | None) -> DataFrame:
    present = loaded_days(spark, target, days)
    if not present:
        return spark.createDataFrame([], _full_schema(T.StructType()))
    groups: dict[str, tuple[T.StructType, list[date]]] = {}
    for d in present:
        s = data_schema(spark, target, [d], merge=True)
        if s is None:
            continue
        groups.setdefault(s.json(), (s, []))[1].append(d)
    wide = reconcile_schemas(s for s, _ in groups.values())
    parts = []
    for s, ds in groups.values():
        paths = [f"{target.rstrip('/')}/{day_folder(d)}" for d in ds]
        part = _read(spark, target, _full_schema(s), paths)
        parts.append(conform(part, wide, keep=PARTITION_NAMES))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def leaf_name(path: Column) -> Column:
    """The ``event_type=`` folder of a data file's path, as stored."""
    return F.regexp_extract(path, _LEAF_RE, 1)


def leaf_value(leaf: Column) -> Column:
    """The event type that a leaf folder's name stands for; null for the default folder."""
    value = decoded_path(F.regexp_replace(leaf, "^event_type=", ""))
    return F.when(value != "__HIVE_DEFAULT_PARTITION__", value)


def leaf_files(spark: SparkSession, target: str, days: Sequence[date] | None = None) -> DataFrame:
    """One row per data file of the table: ``date, leaf, path, length``.

    ``leaf`` is the leaf folder name as stored, e.g. ``event_type=promo%2Fspring%3D24``.
    A listing only: no file is opened.
    """
    if days is not None and len(days) == 0:
        return spark.createDataFrame([], LEAF_FILE_SCHEMA)
    try:
        raw = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(_pattern(target, days))
        )
        raw.schema
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], LEAF_FILE_SCHEMA)
        raise
    path = F.col("path")
    return raw.select(
        F.to_date(F.regexp_extract(path, _DAY_RE, 1)).alias("date"),
        leaf_name(path).alias("leaf"),
        path,
        F.col("length"),
    )


def loaded_days(spark: SparkSession, target: str, days: Sequence[date] | None = None) -> list[date]:
    """Days (of ``days``, or all) under which the table holds data files; a short list."""
    rows = leaf_files(spark, target, days).select("date").distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def leaf_counts(spark: SparkSession, target: str, days: Sequence[date] | None = None) -> DataFrame:
    """Rows per ``(date, event_type)`` leaf, from Parquet metadata: no column is decoded."""
    try:
        df = _read(spark, target, PARTITION_SCHEMA, [_pattern(target, days)])
        df.schema
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], "date date, event_type string, n_rows bigint")
        raise
    return df.groupBy("date", "event_type").agg(F.count("*").alias("n_rows"))
