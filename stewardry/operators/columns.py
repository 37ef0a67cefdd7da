"""Generic column steps: flatten struct columns, conform to a declared schema, normalise names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def flatten_struct(df: DataFrame, recursive: bool = False) -> DataFrame:
    """Expand the first struct column one level into ``PARENT.CHILD`` columns placed last (every row is
    kept). With ``recursive`` all struct columns are expanded until none is left."""
    while True:
        structs = [f for f in df.schema.fields if isinstance(f.dataType, StructType)]
        if not structs:
            return df
        parent = structs[0]
        others = [F.col(_quoted(f.name)) for f in df.schema.fields if f.name != parent.name]
        children = [F.col(_quoted(parent.name)).getField(c.name).alias(f"{parent.name}.{c.name}")
                    for c in parent.dataType.fields]
        df = df.select(*others, *children)
        if not recursive:
            return df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Keep the declared columns in declared order, cast to their types; drop extras; add absent ones as
    typed NULLs."""
    present = set(df.columns)
    return df.select(*[
        (F.col(_quoted(f.name)).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and upper-case every column name."""
    return df.toDF(*[c.strip().upper() for c in df.columns])
