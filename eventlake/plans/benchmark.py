"""Load timings: one write against one write per day, inferred against declared types.

Each run loads into a fresh target, then counts the rows and files it wrote.  Only
the timings and counts reach the driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.dates import window_days
from eventlake.plans.loads import check_days, load_days, load_days_sequentially
from eventlake.sources.loaded import leaf_counts, leaf_files

RESULT_DDL = ("run string, end_date string, lookback_days int, n_days int, schema_mode string, "
              "n_writes int, seconds double, n_rows bigint, n_files bigint, rows_per_second double")


def time_loads(spark: SparkSession, source: str, new_target: Callable[[str], str],
               declared: T.StructType, windows: Sequence[tuple[str, int]]) -> DataFrame:
    """Time three load plans over each window and report rows, files and throughput."""
    out = []
    for end, lookback in windows:
        ok, _ = check_days(spark, source, window_days(end, lookback))
        plans = [
            ("one_write_inferred", "inferred", 1, lambda t: load_days(spark, source, t, ok)),
            ("one_write_declared", "declared", 1, lambda t: load_days(spark, source, t, ok, schema=declared)),
            ("write_per_day_inferred", "inferred", len(ok), lambda t: load_days_sequentially(spark, source, t, ok)),
        ]
        for name, mode, writes, run in plans:
            target = new_target("bench")
            t0 = time.perf_counter()
            run(target)
            secs = time.perf_counter() - t0
            rows = leaf_counts(spark, target).agg(F.sum("n_rows")).first()[0] or 0
            files = leaf_files(spark, target).count()
            out.append((name, end, lookback, len(ok), mode, writes, secs, int(rows), int(files),
                        rows / secs if secs > 0 else None))
    return spark.createDataFrame(out, RESULT_DDL)
