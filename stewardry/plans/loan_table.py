"""Loan rows as a typed table in the columns of the catalog's contract, whatever order the headers of the files have."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.operators import contracts as ct
from stewardry.plans.loans import DEFAULT_TOKENS, data_rows, headers, is_ragged, loan_contract
from stewardry.sources.tables import read_table

# Catalog type names (without length) and the column types that they stand for; any other name is text.
COLUMN_TYPES = {
    "number": "decimal", "numeric": "decimal", "decimal": "decimal", "integer": "int", "int": "int", "bigint": "bigint",
    "float": "double", "double": "double", "boolean": "boolean", "date": "date",
    "timestamp": "timestamp", "timestamp_ntz": "timestamp_ntz",
}


def column_type(declared: str | None) -> str:
    """The column type of a catalog type such as ``NUMBER(38,2)``; a number without digits has 38 and no decimals."""
    name, digits = re.match(r"\s*(\w*)\s*(\(\s*\d+\s*(?:,\s*\d+\s*)?\))?", declared or "").groups()
    kind = COLUMN_TYPES.get(name.lower(), "string")
    return f"decimal{digits or '(38,0)'}" if kind == "decimal" else kind


def conform_rows(lines: DataFrame, contract: DataFrame) -> DataFrame:
    """Every data row as ``file_name, line_no, loan`` and ``unconverted``.

    ``loan`` has one field for each column of the contract, in its order and type. A column that the file lacks, a missing
    value, and a value that is not of the type are null; the last are listed in ``unconverted`` with their column. Names are
    matched trimmed and in any case, the first of equal ones counts. Rows with a wrong number of fields are left out.
    Without any contract column there is no ``loan``, as no table can store a struct without fields.
    """
    kinds: dict[str, str] = {}
    for name, declared in ct.contract_columns(contract):
        if name:
            kinds.setdefault(name, column_type(declared))
    names = F.array(*[F.lit(name) for name in kinds]).cast("array<string>")
    # Places are looked up once for each file, not for each row.
    found = headers(lines).select("file_name", F.transform("header", lambda h: F.upper(F.trim(h))).alias("_header"))
    places = found.select("file_name", F.transform(names, lambda n: F.array_position("_header", n).cast("int")).alias("_places"))
    rows = data_rows(lines).where(~is_ragged(F.col("fields"), F.col("header"))).join(places, "file_name")
    value = F.transform("_places", lambda p: F.when(p > 0, F.try_element_at(F.col("fields"), F.greatest(p, F.lit(1)))))
    rows = rows.select("file_name", "line_no", F.transform(value, lambda v: F.when(~v.isin(*DEFAULT_TOKENS), v)).alias("_values"))
    cells = [(name, kind, F.col("_values")[i]) for i, (name, kind) in enumerate(kinds.items())]
    lost = [F.when(cell.isNotNull() & cell.try_cast(kind).isNull(), F.struct(
        F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"), cell.alias("value"))) for name, kind, cell in cells if kind != "string"]
    nothing = F.array().cast("array<struct<column_name:string,data_type:string,value:string>>")
    loan = [F.struct(*[cell.try_cast(kind).alias(name) for name, kind, cell in cells]).alias("loan")] if cells else []
    return rows.select("file_name", "line_no", *loan,
                       (F.filter(F.array(*lost), lambda x: x.isNotNull()) if lost else nothing).alias("unconverted"))


def loan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loan row in the columns of the loan tape contract."""
    return conform_rows(read_table(spark, tables_dir, "loan_lines"), loan_contract(spark, tables_dir))
