"""Schema drift reports over the landing area.

A day's schema is what JSON inference gives from that day's lines alone, the
schema a per-day load would store.  The schemas of all days, or of all producing
services and days, come from one aggregation over the raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.schemas import CORRUPT_COLUMN, column_types
from eventlake.sources.landing import decoded_path, folder_date, object_schemas, read_text_lines, relative_path


def column_lists(schemas: DataFrame) -> DataFrame:
    """The merged ``schema`` of each group as ``columns``, an array of name and type."""
    listed = F.udf(lambda schema: column_types(schema), "array<struct<column_name: string, data_type: string>>")
    return schemas.withColumn("columns", listed("schema")).drop("schema")


def schemas_by_day(spark: SparkSession, root: str, days: Sequence[date]) -> DataFrame:
    """``(date, column_name, data_type)`` for every top-level column of every given day."""
    found = column_lists(object_schemas(read_text_lines(spark, root, sorted(set(days))), "date"))
    corrupt = F.array(F.struct(F.lit(CORRUPT_COLUMN).alias("column_name"), F.lit("string").alias("data_type")))
    columns = F.when(F.col("n_malformed") > 0, F.concat("columns", corrupt)).otherwise(F.col("columns"))
    return found.select("date", F.explode(columns).alias("column")).select("date", "column.*")


def changes(groups: DataFrame, *keys: str) -> DataFrame:
    """Columns added, removed or retyped from one date to the next of the same ``keys``.

    ``groups`` has a row with ``columns`` for each key and date.
    """
    in_order = Window.partitionBy(*keys).orderBy("date")
    types = groups.select(*keys, "date", F.map_from_entries("columns").alias("new"))
    pairs = types.select("*", F.lag("new").over(in_order).alias("old"), F.lag("date").over(in_order).alias("prev_date"))
    names = F.array_union(F.map_keys("old"), F.map_keys("new"))
    both = pairs.select(*keys, "date", "prev_date", "old", "new", F.explode(names).alias("column_name")).select(
        *keys, "date", "prev_date", "column_name",
        F.try_element_at("old", "column_name").alias("old_type"), F.try_element_at("new", "column_name").alias("new_type"))
    change = F.when(F.col("old_type").isNull(), "added").when(F.col("new_type").isNull(), "removed").otherwise("type_changed")
    return both.filter(~F.col("old_type").eqNullSafe(F.col("new_type"))).select(
        *keys, "date", "prev_date", "column_name", change.alias("change"), "old_type", "new_type")


def drift_report(schemas: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between each day and the previous day listed.

    ``_corrupt_record`` is not a payload column and is ignored.
    """
    columns = F.collect_list(F.struct("column_name", "data_type")).alias("columns")
    return changes(schemas.filter(F.col("column_name") != CORRUPT_COLUMN).groupBy("date").agg(columns))


def producer_drift(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """For each producing service, columns that change from one day on which it sent events to the next.

    ``files`` (``file_path, producer``) tells who wrote each landed file; a null producer is one too.  Types come
    from that service's events of that day alone, all in one pass over the landing area.
    """
    path = F.col("_metadata.file_path")
    lines = spark.read.text(f"{root.rstrip('/')}/date=*").select(
        folder_date(path).alias("date"), relative_path(decoded_path(path)).alias("file_path"), F.col("value").alias("line"))
    lines = lines.join(files.select("file_path", "producer").distinct(), "file_path")
    return changes(column_lists(object_schemas(lines, "producer", "date").filter("n_objects > 0")), "producer")


def declared_differences(schemas: DataFrame, fields: DataFrame) -> DataFrame:
    """Per (day, declared non-struct field): ``'type'``, ``'absent'`` or ``'early'`` issues.

    ``fields`` is the declared field list (``field_name, data_type, since_day``), a
    few rows of configuration; it is attached to every day as a literal array.
    """
    declared = [
        (r["field_name"], r["data_type"], r["since_day"])
        for r in fields.select("field_name", "data_type", "since_day").collect()
        if not r["data_type"].strip().lower().startswith("struct")
    ]
    spec = F.array(*[
        F.struct(F.lit(n).alias("field_name"), F.lit(t).alias("declared_type"),
                 F.lit(d).cast("date").alias("since_day"))
        for n, t, d in declared
    ])
    grid = schemas.select("date").distinct().select("date", F.explode(spec).alias("f")).select("date", "f.*")
    inferred = schemas.select("date", F.col("column_name").alias("field_name"), F.col("data_type").alias("inferred_type"))
    j = grid.join(inferred, ["date", "field_name"], "left")
    expected = F.col("since_day").isNull() | (F.col("since_day") <= F.col("date"))
    issue = (
        F.when(F.col("inferred_type").isNull() & expected, "absent")
        .when(F.col("inferred_type").isNotNull() & ~expected, "early")
        .when(F.col("inferred_type").isNotNull() & (F.col("inferred_type") != F.col("declared_type")), "type")
    )
    return j.select("date", "field_name", "declared_type", "inferred_type", issue.alias("issue")).filter(
        F.col("issue").isNotNull())
