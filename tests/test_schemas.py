from pyspark.sql import types as T

from eventlake.functions.schemas import column_types, declared_schema, reconcile, type_name, widen


def test_widen_rules():
    assert widen(T.LongType(), T.DoubleType()) == T.DoubleType()
    assert widen(T.LongType(), T.StringType()) == T.StringType()
    assert widen(T.NullType(), T.LongType()) == T.LongType()
    assert widen(T.ArrayType(T.LongType()), T.ArrayType(T.DoubleType())) == T.ArrayType(T.DoubleType())
    a = T.StructType([T.StructField("lat", T.DoubleType())])
    b = T.StructType([T.StructField("lat", T.LongType()), T.StructField("acc", T.DoubleType())])
    assert type_name(widen(a, b)) == "struct<lat:double,acc:double>"
    assert widen(T.BooleanType(), T.LongType()) == T.StringType()


def test_reconcile_keeps_all_columns():
    s1 = T.StructType([T.StructField("id", T.LongType()), T.StructField("value", T.LongType())])
    s2 = T.StructType([T.StructField("id", T.LongType()), T.StructField("value", T.DoubleType()),
                       T.StructField("device", T.StringType())])
    r = reconcile([s1, s2])
    assert [(f.name, type_name(f.dataType)) for f in r.fields] == [
        ("id", "bigint"), ("value", "double"), ("device", "string")]


def test_declared_schema_from_pairs(spark):
    s = declared_schema([("geo", "struct<lat:double,lon:double>"), ("user_id", "bigint"), ("tags", "array<string>")])
    assert [(f.name, type_name(f.dataType)) for f in s.fields] == [
        ("geo", "struct<lat:double,lon:double>"), ("user_id", "bigint"), ("tags", "array<string>")]


def test_columns_of_merged_object_schemas():
    text = "OBJECT<A: VOID, `b c`: ARRAY<OBJECT<x: DECIMAL(3,1), `y:`: OBJECT<>>>, d: DECIMAL(21,0), e: ARRAY<VOID>, f: OBJECT<>, g: VARIANT, h: ARRAY<OBJECT<>>>"
    assert column_types(text) == [("A", "string"), ("b c", "array<struct<x:double>>"), ("d", "decimal(21,0)"), ("e", "array<string>"), ("g", "string")]
    assert column_types(None) == column_types("VARIANT") == column_types("OBJECT<>") == []
