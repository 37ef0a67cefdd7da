"""Column contracts from the exported governance catalog, and checks of file headers against them.

The catalog export is three small tables (assets, relations, attributes). A contract is a DataFrame
``(table_name, position, column_name, data_type, nullable)``. It is read once to the driver as metadata
(its size is checked) and enters the checks as literal arrays, so no join with the files is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_TYPE = "Data type missing in catalog"


def column_attributes(assets: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every asset read as a column: ``asset_id, position, column_name, data_type, nullable, description``.

    Names are trimmed and upper-cased; a repeated attribute counts with its greatest value.
    """
    kinds = {"Technical Data Type": "_type", "Is Nullable": "_nullable", "Original Position": "_position", "Description": "description"}
    attrs = attributes.where(F.col("type_name").isin(*kinds)).groupBy("asset_id").agg(
        *[F.max(F.when(F.col("type_name") == k, F.col("value"))).alias(v) for k, v in kinds.items()])
    flag = F.lower(F.trim(F.col("_nullable")))
    return assets.select(F.col("id").alias("asset_id"), "name").join(attrs, "asset_id", "left").select(
        "asset_id",
        F.trim(F.col("_position")).try_cast("int").alias("position"),
        F.upper(F.trim(F.col("name"))).alias("column_name"),
        F.coalesce(F.col("_type"), F.lit(MISSING_TYPE)).alias("data_type"),
        F.when(flag.isin("true", "yes"), F.lit(True)).when(flag.isin("false", "no"), F.lit(False)).alias("nullable"),
        "description")


def contract_from_catalog(assets: DataFrame, relations: DataFrame, attributes: DataFrame, table_name: str,
                          domain_id: str, community_id: str, relation_type_id: str) -> DataFrame:
    """Columns of the table asset with exactly this name, domain and community.

    Its columns are the sources of relations of ``relation_type_id`` that target it.
    """
    table = assets.where((F.col("name") == table_name) & (F.col("domain_id") == domain_id)
                         & (F.col("community_id") == community_id)).select(F.col("id").alias("_table_id"))
    links = relations.where(F.col("relation_type_id") == relation_type_id).join(
        table, F.col("target_id") == F.col("_table_id")).select(F.col("source_id").alias("asset_id")).distinct()
    return links.join(column_attributes(assets, attributes), "asset_id").select(
        F.lit(table_name).alias("table_name"), "position", "column_name", "data_type", "nullable")


def contract_columns(contract: DataFrame) -> list[tuple[str, str]]:
    """(column_name, data_type) of the contract ordered by position: as many rows as one table has columns."""
    rows = contract.select("position", "column_name", "data_type").collect()
    rows.sort(key=lambda r: (r.position is not None, r.position if r.position is not None else 0, r.column_name or ""))
    return [(r.column_name, r.data_type) for r in rows]


def _names_literal(contract: DataFrame) -> Column:
    return F.array(*[F.lit(name) for name, _ in contract_columns(contract)]).cast("array<string>")


def normalize_type(t: Column) -> Column:
    """Trim, lower-case and drop a parenthesised length; 'varchar' counts as 'string'."""
    base = F.regexp_replace(F.lower(F.trim(t)), r"\s*\(.*\)\s*$", "")
    return F.when(base == "varchar", F.lit("string")).otherwise(base)


def column_set_findings(headers: DataFrame, contract: DataFrame) -> DataFrame:
    """Per file: counts, missing and extra names (trimmed, lower-cased) and whether the sets match."""
    def norm(arr: Column) -> Column:
        return F.transform(arr, lambda n: F.lower(F.trim(n)))

    files = headers.withColumn("_contract", _names_literal(contract))
    expected = F.array_sort(F.array_distinct(norm(F.col("_contract"))))
    actual = F.array_sort(F.array_distinct(norm(F.col("header"))))
    out = files.select(
        "file_name",
        F.size("_contract").cast("int").alias("expected_count"),
        F.size("header").cast("int").alias("actual_count"),
        F.array_sort(F.array_except(expected, actual)).alias("missing"),
        F.array_sort(F.array_except(actual, expected)).alias("extra"),
    )
    return out.withColumn("passed", (F.col("expected_count") == F.col("actual_count"))
                          & (F.size("missing") == 0) & (F.size("extra") == 0))


def column_order_findings(headers: DataFrame, contract: DataFrame, whole: bool = False) -> DataFrame:
    """Header positions (0-based) whose name differs from the contract's, up to the end of the shorter list.

    With ``whole``, positions that only one of the lists has are findings too, with a null name for the other.
    """
    files = headers.withColumn("_contract", _names_literal(contract))
    pairs = F.arrays_zip(F.col("_contract").alias("expected"), F.col("header").alias("actual"))
    n = (F.greatest if whole else F.least)(F.size("_contract"), F.size("header"))
    exploded = files.select("file_name", n.alias("_n"), F.posexplode(pairs).alias("position", "pair"))
    return exploded.where((F.col("position") < F.col("_n")) & ~F.col("pair.expected").eqNullSafe(F.col("pair.actual"))).select(
        "file_name", F.col("position").cast("int").alias("position"),
        F.col("pair.expected").alias("expected_name"), F.col("pair.actual").alias("actual_name"))


def column_type_findings(observed: DataFrame, contract: DataFrame, files: DataFrame) -> DataFrame:
    """For each file and contract column, the declared type against the type found (NULL when absent)."""
    declared = F.array(*[F.struct(F.lit(n).alias("column_name"), F.lit(t).cast("string").alias("data_type"))
                         for n, t in contract_columns(contract)]).cast("array<struct<column_name:string,data_type:string>>")
    per_file = files.select("file_name").distinct().select("file_name", F.explode(declared).alias("_c")).select(
        "file_name", "_c.column_name", "_c.data_type")
    found = observed.select("file_name", F.col("normalized_name").alias("column_name"),
                            F.col("data_type").alias("found_type")).dropDuplicates(["file_name", "column_name"])
    joined = per_file.join(found, on=["file_name", "column_name"], how="left")
    differs = F.col("found_type").isNull() | (normalize_type(F.col("data_type")) != normalize_type(F.col("found_type")))
    return joined.where(differs).select("file_name", "column_name", F.col("data_type").alias("expected_type"),
                                        "found_type")
