"""Event content fingerprints: compare events by what they say, not how they are written.

Two deliveries of an event are the same content when their JSON objects hold the
same field-value pairs: key order and spacing do not matter, nested values compare
by value (1 equals 1.0), and a missing field differs from a field set to null.  The
parsed table cannot tell missing from null, so content is taken from the raw line: each
object (or each element of an array of objects) is written anew with sorted keys and
hashed.  Only event ids and hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def object_contents(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per JSON object in well-formed lines: the line's other columns, ``event_id``, ``content``.

    ``event_id`` is null where it isn't a whole number.
    """
    text = F.col(line)
    first = F.regexp_extract(text, r"^\s*(\S)", 1)
    elements = F.when(first == "[", F.from_json(text, "array<string>")).otherwise(F.array(text))
    others = [c for c in lines.columns if c != line]
    objects = lines.select(*others, F.explode(elements).alias("object")).select(*others, F.try_parse_json("object").alias("object"))
    event_id = F.try_variant_get("object", "$.event_id", "variant")
    whole = F.when(F.schema_of_variant(event_id) == "BIGINT", F.try_variant_get("object", "$.event_id", "bigint"))
    return objects.where(F.col("object").isNotNull()).select(
        *others, whole.alias("event_id"), F.sha2(F.to_json("object"), 256).alias("content"))


def conflicting_ids(contents: DataFrame, day: Column | str = "date") -> DataFrame:
    """Event ids seen with two or more distinct contents: versions, rows and folder dates."""
    per_version = contents.filter(F.col("event_id").isNotNull()).groupBy("event_id", "content").agg(
        F.count("*").alias("n"))
    versions = per_version.groupBy("event_id").agg(
        F.count("*").alias("n_versions"), F.sum("n").cast("bigint").alias("n_rows"))
    dates = (
        contents.filter(F.col("event_id").isNotNull())
        .select("event_id", F.col(day) if isinstance(day, str) else day)
        .distinct().groupBy("event_id").agg(F.count("*").alias("n_dates"))
    )
    return versions.filter(F.col("n_versions") >= 2).join(dates, "event_id", "left").select(
        "event_id", "n_versions", "n_rows", "n_dates")
