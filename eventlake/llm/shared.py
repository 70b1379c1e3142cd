"""Helpers that several operators use: written intermediate tables and text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.storage import new_folder


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    What follows starts from the files, so a lost executor costs a read and not the whole history,
    and Spark knows the table's real size when it plans joins.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_of(df: DataFrame, column: str = "text") -> Column:
    """A text column with null as the empty text."""
    return F.coalesce(df[column], F.lit(""))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few texts as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The groups of two or more rows with equal keys, from batches of a partition that is sorted by them."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        if batch.num_rows:
            changes = np.zeros(batch.num_rows - 1, bool)
            for key in keys:
                values = batch[key].to_numpy()
                changes |= values[1:] != values[:-1]
            starts = np.r_[0, np.flatnonzero(changes) + 1]
            sizes = np.diff(starts)
            for i in np.flatnonzero(sizes > 1):
                yield batch.slice(starts[i], sizes[i])
            rest = batch.slice(starts[-1])
    if rest is not None and rest.num_rows > 1:
        yield rest
