"""Generic column steps on made-up rows."""

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from stewardry.operators.columns import conform_to_schema, flatten_struct, normalize_column_names


def test_flatten_keeps_rows_and_places_children_last(spark):
    df = spark.createDataFrame([(1, (2, (3,))), (4, None), (5, (6, None))],
                               "id int, s struct<a:int, t:struct<b:int>>")
    one = flatten_struct(df)
    assert one.columns == ["id", "s.a", "s.t"] and one.count() == 3
    deep = flatten_struct(df, recursive=True)
    assert deep.columns == ["id", "s.a", "s.t.b"]
    assert sorted(tuple(r) for r in deep.collect()) == [(1, 2, 3), (4, None, None), (5, 6, None)]


def test_conform_and_normalise(spark):
    df = spark.createDataFrame([("x", 1, "extra")], "b string, a int, junk string")
    schema = StructType([StructField("a", StringType()), StructField("b", StringType()),
                         StructField("c", IntegerType())])
    out = conform_to_schema(df, schema)
    assert out.columns == ["a", "b", "c"] and tuple(out.first()) == ("1", "x", None)
    assert normalize_column_names(spark.createDataFrame([(1,)], "` ab c ` int")).columns == ["AB C"]
