"""Which fields and value types each file of JSON lines really holds, nested ones included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.functions import consent_json as cj
from stewardry.session import state_root
from stewardry.sources.tables import read_table, spread

FILE = ["batch_id", "file_name"]


def value_type(value: Column) -> Column:
    """JSON type of a VARIANT: object, array, string, number, boolean or null."""
    name = F.schema_of_variant(value)
    return (F.when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array").when(name == "STRING", "string")
            .when(name == "BOOLEAN", "boolean").when(name == "VOID", "null").otherwise("number"))


def _fields(objects: DataFrame) -> DataFrame:
    """One row for each member of ``value``, with its path, type and value."""
    opened = objects.lateralJoin(objects.sparkSession.tvf.variant_explode(F.col("value").outer()).toDF("_pos", "_key", "_member"))
    path = F.concat_ws(".", "path", "_key")
    return opened.select(*FILE, "line_no", path.alias("path"), value_type(F.col("_member")).alias("value_type"), F.col("_member").alias("value"))


def field_inventory(lines: DataFrame) -> DataFrame:
    """Per file, path and value type: how many lines have such a value there, and the first of them.

    Lines that are not one JSON object are left out. Objects are listed and entered, level by level; arrays are listed
    only. The keys of a path are joined with dots. Where a key itself holds a dot, two places of a line may share a
    path; such lines are counted once.
    """
    spark, columns = lines.sparkSession, [*FILE, "line_no", "path", "value_type"]
    state_root(spark)
    parsed = spread(lines.select(*FILE, "line_no", "line")).withColumn("value", cj.parse(F.col("line")))
    # A dot inside a key, or an escape that may stand for one.
    dotted = F.col("line").rlike(r'\.[^"]*"\s*:') | F.col("line").contains("\\\\")
    level = (parsed.where(cj.is_single_object(F.col("line"), F.col("value")))
             .select(*FILE, "line_no", F.lit(None).cast("string").alias("path"), "value", dotted.alias("dotted")))
    plain, others = level.where("not dotted"), level.where("dotted")
    found = []
    for objects, once in ((plain, False), (others, True)):
        levels = []
        objects = objects.drop("dotted").checkpoint()
        while not objects.isEmpty():
            members = _fields(objects)
            levels.append(members.select(*columns))
            objects = members.where("value_type = 'object'").drop("value_type").checkpoint()
        for rows in levels if not once else [_union(levels).distinct()] if levels else []:
            found.append(rows.groupBy(*FILE, "path", "value_type").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first")))
    if not found:
        found = [level.select(*FILE, "path", F.lit("").alias("value_type"), F.lit(0).cast("bigint").alias("n"), F.col("line_no").alias("first")).limit(0)]
    return _union(found).groupBy(*FILE, "path", "value_type").agg(F.sum("n").alias("line_count"), F.min("first").alias("first_line_no"))


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def consent_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types of every consent file."""
    return field_inventory(read_table(spark, tables_dir, "consent_lines"))
