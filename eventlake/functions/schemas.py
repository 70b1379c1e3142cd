"""Schema helpers: declared field lists, type names, widening and reconciling casts.

Event payloads carry no schema; a day's types are whatever JSON inference gives
(whole numbers ``bigint``, any fraction ``double``, numbers mixed with text
``string``, objects as structs with sorted fields).  Days inferred separately can
disagree, so a reader that spans days needs one *wider* type per column: ``bigint``
and ``double`` give ``double``, a number and text give text, structs merge their
fields, and anything else falls back to text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def type_name(dt: T.DataType) -> str:
    """Type written the way Spark DDL prints it: ``bigint``, ``struct<a:bigint>``, ``array<string>``."""
    return dt.simpleString()


def schema_ddl(fields: Iterable[tuple[str, str]]) -> str:
    """DDL text for (name, type) pairs, names quoted."""
    return ", ".join(f"`{name}` {ddl}" for name, ddl in fields)


def declared_schema(fields: DataFrame | Iterable[tuple[str, str]], name_col: str = "field_name",
                    type_col: str = "data_type") -> T.StructType:
    """StructType of a declared field list (a small table of field names and DDL types).

    The field list is configuration, a few rows, so it is read to the driver.
    """
    if isinstance(fields, DataFrame):
        pairs = [(r[0], r[1]) for r in fields.select(name_col, type_col).orderBy(name_col).collect()]
    else:
        pairs = list(fields)
    out = T.StructType()
    for name, ddl in pairs:
        out.add(name, T.DataType.fromDDL(ddl), True)
    return out


def with_corrupt_column(schema: T.StructType, name: str = CORRUPT_COLUMN) -> T.StructType:
    """The schema with a string column for malformed lines, added once."""
    if name in schema.fieldNames():
        return schema
    return T.StructType(list(schema.fields) + [T.StructField(name, T.StringType(), True)])


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def _is_number(dt: T.DataType) -> bool:
    return isinstance(dt, _INTEGRAL + _FRACTIONAL + (T.DecimalType,))


def widen(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type that holds values of both ``a`` and ``b`` as inference would."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if _is_number(a) and _is_number(b):
        if isinstance(a, _FRACTIONAL) or isinstance(b, _FRACTIONAL):
            return T.DoubleType()
        if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
            return T.LongType()
        pa = a.precision if isinstance(a, T.DecimalType) else 20
        pb = b.precision if isinstance(b, T.DecimalType) else 20
        sa = a.scale if isinstance(a, T.DecimalType) else 0
        sb = b.scale if isinstance(b, T.DecimalType) else 0
        scale = max(sa, sb)
        prec = min(38, max(pa - sa, pb - sb) + scale)
        return T.DecimalType(prec, scale)
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return merge_structs(a, b)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(widen(a.elementType, b.elementType), True)
    return T.StringType()


def merge_structs(a: T.StructType, b: T.StructType) -> T.StructType:
    """Union of two structs' fields, each widened; fields keep their first position."""
    fields = {f.name: f.dataType for f in a.fields}
    order = [f.name for f in a.fields]
    for f in b.fields:
        if f.name in fields:
            fields[f.name] = widen(fields[f.name], f.dataType)
        else:
            fields[f.name] = f.dataType
            order.append(f.name)
    return T.StructType([T.StructField(n, fields[n], True) for n in order])


def reconcile(schemas: Iterable[T.StructType]) -> T.StructType:
    """One schema wide enough for every schema given."""
    out = T.StructType()
    for s in schemas:
        out = merge_structs(out, s)
    return out


def cast_to(col: Column, src: T.DataType, dst: T.DataType) -> Column:
    """Convert ``col`` of type ``src`` to ``dst``, field by field for nested types."""
    if src == dst:
        return col
    if isinstance(src, T.NullType):
        return F.lit(None).cast(dst)
    if isinstance(dst, T.StringType):
        if isinstance(src, (T.StructType, T.ArrayType, T.MapType)):
            return F.to_json(col)
        return col.cast("string")
    if isinstance(src, T.StructType) and isinstance(dst, T.StructType):
        have = {f.name: f.dataType for f in src.fields}
        parts = []
        for f in dst.fields:
            if f.name in have:
                parts.append(cast_to(col.getField(f.name), have[f.name], f.dataType).alias(f.name))
            else:
                parts.append(F.lit(None).cast(f.dataType).alias(f.name))
        return F.when(col.isNull(), F.lit(None).cast(dst)).otherwise(F.struct(*parts))
    if isinstance(src, T.ArrayType) and isinstance(dst, T.ArrayType):
        return F.transform(col, lambda x: cast_to(x, src.elementType, dst.elementType))
    return col.cast(dst)


def conform(df: DataFrame, target: T.StructType, keep: Iterable[str] = ()) -> DataFrame:
    """Project ``df`` onto ``target``: cast present columns, add absent ones as null."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = [F.col(k) for k in keep]
    for f in target.fields:
        if f.name in have:
            cols.append(cast_to(F.col(f"`{f.name}`"), have[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def schema_rows(schema: T.StructType) -> list[tuple[str, str]]:
    """(column name, type name) for each top-level field."""
    return [(f.name, type_name(f.dataType)) for f in schema.fields]


_SCALAR = re.compile(r"([A-Z_]+)(?:\((\d+),(\d+)\))?")
_NAME = re.compile(r"`((?:[^`]|``)*)`: |([^`:]*): ")


def _read_type(text: str, at: int, quote: bool) -> tuple[str | list[tuple[str, str]] | None, int]:
    """The type that begins at a place of ``text``, and the place behind it."""
    if text.startswith("OBJECT<", at):
        at, fields = at + 7, []
        while text[at] != ">":
            name = _NAME.match(text, at)
            kind, at = _read_type(text, name.end(), quote)
            fields.append((name[2] if name[1] is None else name[1].replace("``", "`"), kind))
            at += 2 * text.startswith(", ", at)
        return [(name, _written(kind, quote)) for name, kind in fields if kind], at + 1
    if text.startswith("ARRAY<", at):
        kind, at = _read_type(text, at + 6, quote)
        return (f"array<{_written(kind, quote)}>" if kind else None), at + 1
    scalar = _SCALAR.match(text, at)
    if scalar[1] == "DECIMAL":
        kind = f"decimal({scalar[2]},0)" if scalar[3] == "0" and int(scalar[2]) > 18 else "double"
    else:
        kind = {"VOID": "string", "VARIANT": "string"}.get(scalar[1], scalar[1].lower())
    return kind, scalar.end()


def _written(kind: str | list[tuple[str, str]], quote: bool) -> str:
    if isinstance(kind, str):
        return kind
    return "struct<" + ",".join((f"`{name.replace('`', '``')}`" if quote else name) + f":{inner}" for name, inner in kind) + ">"


def column_types(variant_schema: str | None, quote: bool = False) -> list[tuple[str, str]]:
    """(column, type) for each field of objects whose merged schema is given as Spark writes it for variants.

    Types are those that JSON inference gives: fractions are ``double``, whole numbers wider than 64 bits
    ``decimal(p,0)``, fields that are always null or of mixed kinds ``string``; always-empty objects are left out.
    With ``quote`` the names inside types are quoted, so that Spark can parse them.
    """
    columns = _read_type(variant_schema, 0, quote)[0] if variant_schema else []
    return columns if isinstance(columns, list) else []
