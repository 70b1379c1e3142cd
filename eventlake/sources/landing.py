"""The landing area: daily folders ``<root>/date=YYYY-MM-DD/`` of JSON Lines files.

Readers here never look outside the days asked for: day folders are addressed by
path (a list of folders, or a glob over them for listings), so Spark lists and
infers only the window.  The day a row belongs to is always its folder date, taken
from the file's path, never a timestamp inside the event.

* :func:`list_files` lists files with their sizes, reading no content.
* :func:`day_status` tells, per requested day, whether it has lines, only
  zero-byte files, or no folder at all.
* :func:`read_events` parses the JSON of whole day folders in one scan.
* :func:`read_lines` yields raw lines with their file and line number;
  :func:`read_text_lines` yields only day and text, from a splittable scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.dates import day_folder, parse_day
from eventlake.functions.schemas import CORRUPT_COLUMN, column_types, with_corrupt_column
from eventlake.functions.storage import new_folder

PAYLOAD_DATE = "payload_date"
FILE_LIST_SCHEMA = "date date, file_path string, path string, length bigint, modified timestamp"
_FOLDER_DATE_RE = r"date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$"
_FILE, _MARK = "__landed_file", "\x01"


def day_paths(root: str, days: Sequence[date]) -> list[str]:
    """Folder path of each day under ``root``."""
    return [f"{root.rstrip('/')}/{day_folder(d)}" for d in days]


def days_glob(root: str, days: Sequence[date]) -> str:
    """A glob matching the folders of ``days`` that exist; absent days match nothing."""
    inner = ",".join(d.isoformat() for d in sorted(set(days)))
    return f"{root.rstrip('/')}/date={{{inner}}}"


def folder_date(path: Column) -> Column:
    """The ``date=YYYY-MM-DD`` folder of a file path, as a date."""
    return F.try_to_date(F.regexp_extract(path, _FOLDER_DATE_RE, 1), "yyyy-MM-dd")


def relative_path(path: Column) -> Column:
    """``date=YYYY-MM-DD/<file name>``: a file's path relative to the landing root."""
    parts = F.split(path, "/")
    return F.concat_ws("/", F.element_at(parts, -2), F.element_at(parts, -1))


def decoded_path(uri: Column) -> Column:
    """A file URI (as in ``_metadata.file_path``) as the plain path it names.

    Folder names keep their own escapes: ``event_type=a%2Fb`` stays ``a%2Fb``.
    """
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def _is_missing_path(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def landed_days(spark: SparkSession, root: str) -> list[date]:
    """Every day that has a folder under ``root``, oldest first, from one listing of the root."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/date=*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    days = (parse_day(str(status.getPath().getName()).removeprefix("date=")) for status in found)
    return sorted(day for day in days if day)


def list_files(spark: SparkSession, root: str, days: Sequence[date] | None = None) -> DataFrame:
    """One row per landed file: folder date, relative path, full path, size, mtime.

    A metadata-only scan: the ``binaryFile`` source opens no file unless its content
    is selected, so this costs one listing of the requested day folders.
    """
    if days is not None and len(days) == 0:
        return spark.createDataFrame([], FILE_LIST_SCHEMA)
    pattern = root if days is None else days_glob(root, days)
    try:
        raw = spark.read.format("binaryFile").option("basePath", root).load(pattern)
        raw.schema  # resolves the listing now, so a missing root surfaces here
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], FILE_LIST_SCHEMA)
        raise
    return raw.select(
        folder_date(F.col("path")).alias("date"),
        relative_path(F.col("path")).alias("file_path"),
        F.col("path"),
        F.col("length"),
        F.col("modificationTime").alias("modified"),
    )


def day_statuses(spark: SparkSession, root: str, days: Sequence[date]) -> dict[date, tuple[int, int, str, int]]:
    """Per requested day: ``(n_files, n_nonempty, status, n_bytes)``.

    ``status`` is ``'ok'`` when some file of the day has bytes (and so a line),
    ``'empty'`` when the folder holds only zero-byte files (or none) and ``'absent'``
    when the day has no folder.  Spark lists the files and counts those with bytes.  It
    skips zero-byte files, so the Hadoop file system tells which folders exist and how many
    files are in each, with a few calls for each day however many files it has.
    """
    if not days:
        return {}
    files = list_files(spark, root, days).filter("length > 0").groupBy("date")
    filled = {r["date"]: (r["n"], r["n_bytes"]) for r in
              files.agg(F.count("*").alias("n"), F.sum("length").alias("n_bytes")).collect()}
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path_of(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = {}
    for day, folder in zip(days, day_paths(root, days)):
        if not fs.exists(path_of(folder)):
            out[day] = (0, 0, "absent", 0)
            continue
        n_files = len(fs.globStatus(path_of(f"{folder}/[^_.]*")) or [])
        nonempty, n_bytes = filled.get(day, (0, 0))
        out[day] = (n_files, nonempty, "ok" if nonempty else "empty", n_bytes)
    return out


def day_status(spark: SparkSession, root: str, days: Sequence[date]) -> DataFrame:
    """:func:`day_statuses` as a DataFrame: ``date, n_files, n_nonempty, status, n_bytes``."""
    rows = [(d, *v) for d, v in sorted(day_statuses(spark, root, days).items())]
    return spark.createDataFrame(rows, "date date, n_files bigint, n_nonempty bigint, status string, n_bytes bigint")


def missing_days(spark: SparkSession, root: str, days: Sequence[date]) -> DataFrame:
    """Days that cannot be loaded: ``(date, reason)`` with reason ``'absent'`` or ``'empty'``."""
    return (
        day_status(spark, root, days)
        .filter(F.col("status") != "ok")
        .select("date", F.col("status").alias("reason"))
    )


def normalize_events(raw: DataFrame) -> DataFrame:
    """Give parsed JSON the table's shape.

    ``date`` becomes the folder date of each row's file; a payload field that was
    itself called ``date`` is kept as ``payload_date`` (with underscores added while that
    name is taken); the malformed-line column and
    ``event_type`` always exist, so every window shares one column set.
    """
    df = raw.select("*", folder_date(F.col("_metadata.file_path")).alias("__folder_date"))
    if "date" in raw.columns:
        taken, name = {c.lower() for c in raw.columns}, PAYLOAD_DATE
        while name in taken:
            name += "_"
        df = df.withColumnRenamed("date", name)
    df = df.withColumnRenamed("__folder_date", "date")
    if CORRUPT_COLUMN not in df.columns:
        df = df.withColumn(CORRUPT_COLUMN, F.lit(None).cast("string"))
    if "event_type" not in df.columns:
        df = df.withColumn("event_type", F.lit(None).cast("string"))
    return df


def json_reader(spark: SparkSession, schema: T.StructType | None = None):
    """A JSON Lines reader that keeps malformed lines as text in ``_corrupt_record``."""
    reader = (
        spark.read.option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    )
    if schema is not None:
        reader = reader.schema(with_corrupt_column(schema))
    return reader


def object_schemas(lines: DataFrame, *keys: str) -> DataFrame:
    """The merged schema of all JSON objects in ``lines``, alone or in an array, per group of ``keys``.

    One pass, combined in each task first.  ``schema`` is as Spark writes it for variants (see
    :func:`eventlake.functions.schemas.column_types`); ``n_objects`` and ``n_malformed`` count objects and lines
    that are no events.  Objects that repeat a key don't count for the schema.
    """
    kind = F.col("kind")
    elements = F.when(kind == "array", F.from_json("line", "array<string>")).when(kind == "object", F.array("line"))
    # A fraction of zeros would pass for a whole number.
    whole = F.regexp_replace("object", r"([:,\[]\s*-?[0-9]+)\.0+(?![0-9])", "$1.5")
    fraction = F.when(F.contains(F.col("object"), F.lit(".0")), whole).otherwise(F.col("object"))
    kinds = lines.select(*keys, "line", line_kind(F.col("line")).alias("kind"))
    return kinds.select(*keys, "kind", F.explode_outer(elements).alias("object")).groupBy(*keys).agg(
        F.schema_of_variant_agg(F.try_parse_json(fraction)).alias("schema"), F.count_if(F.col("kind") == "malformed").alias("n_malformed"),
        F.count_if(F.col("object").isNotNull()).alias("n_objects"))


def inferred_schema(lines: DataFrame) -> T.StructType:
    """Columns and types of the given lines, with the column for malformed ones if there are any."""
    found = object_schemas(lines).first()
    fields = [T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in column_types(found["schema"], quote=True)]
    if found["n_malformed"]:
        fields.append(T.StructField(CORRUPT_COLUMN, T.StringType()))
    return T.StructType(sorted(fields, key=lambda f: f.name))


def infer_schema(spark: SparkSession, root: str, days: Sequence[date]) -> T.StructType:
    """The top-level columns and types that the JSON objects of ``days`` imply."""
    return inferred_schema(read_text_lines(spark, root, days))


def drops_rest(line: Column) -> Column:
    """Whether the JSON reader would take a line's first value and drop what stands behind it."""
    return (n_values(line) != 1) & F.from_json(line, "array<struct<`__probe`: string>>").isNotNull()


def joined_line_files(spark: SparkSession, root: str, days: Sequence[date]) -> set[str]:
    """The files of ``days`` (paths relative to the root) that have lines with more than one JSON value."""
    if not days:
        return set()
    text = spark.read.text(day_paths(root, days)).filter(drops_rest(F.col("value")))
    return {r[0] for r in text.select(relative_path(decoded_path(F.col("_metadata.file_path")))).distinct().collect()}


def read_plain_files(spark: SparkSession, paths: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """Parse landed files that are known to have no line with more than one JSON value."""
    return normalize_events(json_reader(spark, schema).json(list(paths)))


def read_files(spark: SparkSession, paths: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """Parse landed files, or all files of day folders, as one data set (see :func:`read_events`).

    The JSON reader takes only the first value of a line.  A text scan therefore looks for
    lines with more.  Files that have any are read from a copy in the shared folder, where such lines
    begin with a character that no JSON has, so that the reader keeps them whole as malformed.
    """
    raw = json_reader(spark, schema).json(list(paths))
    text = spark.read.text(list(paths)).select(F.col("_metadata.file_path").alias(_FILE), F.col("value").alias("line"))
    spoilt = text.filter(drops_rest(F.col("line")))
    if not spoilt.agg(F.count("*")).first()[0]:
        return normalize_events(raw)
    if schema is None:
        raw = json_reader(spark, inferred_schema(text)).json(list(paths))
    listed = new_folder(spark, "files-with-joined-lines")
    spoilt.select(_FILE).distinct().write.parquet(listed)
    files = spark.read.schema(f"{_FILE} string").parquet(listed)
    copy = new_folder(spark, "marked-lines")
    line = F.when(drops_rest(F.col("line")), F.concat(F.lit(_MARK), "line")).otherwise(F.col("line"))
    marked = text.join(files, _FILE, "left_semi").select(folder_date(F.col(_FILE)).alias("date"), line.alias("value"))
    marked.write.partitionBy("date").text(copy)
    whole = normalize_events(raw.join(files, raw.metadataColumn("_metadata")["file_path"] == files[_FILE], "left_anti"))
    copied = normalize_events(json_reader(spark, raw.schema).json(day_paths(copy, landed_days(spark, copy))))
    unmarked = F.regexp_replace(CORRUPT_COLUMN, f"^{_MARK}", "")
    return whole.unionByName(copied.withColumn(CORRUPT_COLUMN, unmarked))


def read_events(spark: SparkSession, root: str, days: Sequence[date],
                schema: T.StructType | None = None) -> DataFrame:
    """Parse every file of the given day folders as one data set.

    Without ``schema`` the types are inferred over exactly these days (one extra pass);
    with one, fields not declared are dropped and values that do not fit their type
    become null while the line's text lands in ``_corrupt_record``.  A line with anything
    behind its first JSON value is malformed, and kept whole.  Every folder
    must exist: check days with :func:`day_status` first.
    """
    return read_files(spark, day_paths(root, days), schema)


def line_events(line: Column, schema: T.StructType, kind: Column | None = None) -> Column:
    """The rows that a landed line gives, as a list of structs of ``schema`` (see :func:`read_events`).

    ``kind`` is a column that holds the :func:`line_kind`; without it each line is parsed once more for
    every use of its kind.  For text that doesn't come through the JSON reader.  Unlike that reader it writes a
    fraction that is kept as text without closing zeros, ``12.50`` as ``12.5``.
    """
    full = with_corrupt_column(schema)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}

    def kept(corrupt: Column, event: Column | None = None) -> Column:
        fields = [F.lit(None).cast(f.dataType) if event is None else event[f.name] for f in full if f.name != CORRUPT_COLUMN]
        names = [f.name for f in full if f.name != CORRUPT_COLUMN]
        return F.struct(*(field.alias(name) for field, name in zip(fields, names)), corrupt.alias(CORRUPT_COLUMN))

    def parsed(text: Column) -> Column:
        return F.from_json(text, full, options)

    # One value that doesn't fit marks all rows of an array.
    elements = F.transform(F.from_json(line, "array<string>"), parsed)
    misfit = F.when(F.exists(elements, lambda event: event[CORRUPT_COLUMN].isNotNull()), line)
    kind = line_kind(line) if kind is None else kind
    return (
        F.when(kind == "object", F.array(parsed(line)))
        .when(kind == "malformed", F.array(kept(line)))
        .when(kind == "array", F.transform(elements, lambda event: kept(misfit, event)))
    )


class MissingDaysError(ValueError):
    """Raised before any work when requested days have no folder or no lines."""

    def __init__(self, missing: Sequence[tuple[date, str]]):
        self.missing = list(missing)
        names = ", ".join(f"{d.isoformat()} ({reason})" for d, reason in self.missing)
        super().__init__(f"{len(self.missing)} day(s) of the window cannot be loaded: {names}")


def read_day(spark: SparkSession, root: str, day: date, schema: T.StructType | None = None) -> DataFrame:
    """Parse one day folder; types are inferred from that day alone unless ``schema`` is given."""
    return read_window(spark, root, day, 0, schema)


def read_window(spark: SparkSession, root: str, end_date: date | str, lookback_days: int | None,
                schema: T.StructType | None = None, on_missing: str = "error") -> DataFrame:
    """Parse the day folders of a window as one data set with one set of column types.

    Only the window's folders are listed and read.  With ``on_missing='error'`` a
    window day without a folder or without lines raises :class:`MissingDaysError`
    naming every such day; ``'skip'`` reads the other days.
    """
    from eventlake.functions.dates import window_days

    days = window_days(end_date, lookback_days)
    st = day_statuses(spark, root, days)
    bad = [(d, st[d][2]) for d in days if st[d][2] != "ok"]
    if bad and on_missing == "error":
        raise MissingDaysError(bad)
    ok = [d for d in days if st[d][2] == "ok"]
    if not ok:
        raise MissingDaysError(bad)
    return read_events(spark, root, ok, schema)


def read_lines(spark: SparkSession, root: str, days: Sequence[date] | None = None) -> DataFrame:
    """Raw lines: ``date, file_path, line_no, line`` (1-based line numbers).

    Each file is split on its line breaks (``\\n``, ``\\r\\n`` or ``\\r``) in the task
    that reads it; a final line break ends the last line rather than opening a new one.
    """
    if days is not None and len(days) == 0:
        return spark.createDataFrame([], "date date, file_path string, line_no bigint, line string")
    paths = root if days is None else days_glob(root, days)
    try:
        raw = spark.read.format("binaryFile").option("basePath", root).load(paths)
        raw.schema
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], "date date, file_path string, line_no bigint, line string")
        raise
    text = F.decode(F.col("content"), "UTF-8")
    body = F.regexp_replace(text, r"(\r\n|\r|\n)\z", "")
    return (
        raw.filter(F.col("length") > 0)
        .select(
            folder_date(F.col("path")).alias("date"),
            relative_path(F.col("path")).alias("file_path"),
            F.posexplode(F.split(body, r"\r\n|\r|\n", -1)).alias("pos", "line"),
        )
        .select("date", "file_path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
    )


def read_text_lines(spark: SparkSession, root: str, days: Sequence[date] | None = None) -> DataFrame:
    """Raw lines as ``date, line``, without file or line number.

    The text source splits large files across tasks, breaking lines the way the
    JSON reader does (``\\n``, ``\\r\\n`` or ``\\r``), so this suits passes over
    the whole landing area that only need each line's text and day.
    """
    if days is not None and len(days) == 0:
        return spark.createDataFrame([], "date date, line string")
    try:
        raw = spark.read.text(root if days is None else days_glob(root, days))
        raw.schema
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], "date date, line string")
        raise
    return raw.select(folder_date(F.col("_metadata.file_path")).alias("date"), F.col("value").alias("line"))


def n_values(line: Column) -> Column:
    """How many JSON values, separated by commas, a line holds; -1 if it is anything else."""
    # With another value put behind it, a line that ends in a comma is no list either.
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), line, F.lit(", 0]"))), F.lit(0)) - 1


def line_kind(line: Column) -> Column:
    """Classify a raw line as ``'blank'``, ``'object'``, ``'array'`` or ``'malformed'``.

    Uses the same JSON parser as the reader: an object parses without error, an
    array parses as objects only.  A malformed line is the one the reader keeps as
    text in ``_corrupt_record``, also when it begins with a whole value.
    """
    probe_obj = F.from_json(
        line,
        "`__probe` string, `_corrupt_record` string",
        {"columnNameOfCorruptRecord": CORRUPT_COLUMN, "mode": "PERMISSIVE"},
    )
    probe_arr = F.from_json(line, "array<struct<`__probe`: string>>")
    first = F.regexp_extract(line, r"^\s*(\S)", 1)
    return (
        F.when(line.rlike(r"^\s*$"), "blank")
        .when(n_values(line) != 1, "malformed")
        .when((first == "{") & probe_obj.getField(CORRUPT_COLUMN).isNull(), "object")
        .when((first == "[") & F.forall(probe_arr, Column.isNotNull), "array")
        .otherwise("malformed")
    )
