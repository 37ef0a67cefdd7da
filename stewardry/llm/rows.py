"""Small helpers shared by the corpus operators: free column names, text keys, keeping chosen rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.session import state_root

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, blank.
SPACES = "\t\n\x0b\x0c\r "
# A word is a maximal run of any other characters (Java and Python regular expressions read it alike).
WORD = r"[^\x20\x09-\x0D]+"


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_key(text: Column) -> Column:
    """128 hashed bits of a text (null counts as empty): equal for equal texts only, for all practical sizes."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit("second"), text).alias("b"))


def checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage there."""
    state_root(spark)
    return df.checkpoint()


def keep_rows(docs: DataFrame, chosen: DataFrame, key: Column) -> DataFrame:
    """The rows of ``docs`` named by ``chosen(doc_id, key)``, each once, with the columns of ``docs``.

    ``chosen`` has no row twice. Rows of ``docs`` that repeat both id and key are one document and
    stay once. The join and the removal of repeats share one shuffle of the texts.
    """
    name = free_name(docs, "row_key")
    keyed = docs.withColumn(name, F.struct(F.col("doc_id").alias("id"), key.alias("key")))
    wanted = chosen.select(F.struct(F.col("doc_id").alias("id"), F.col("key").alias("key")).alias(name))
    return keyed.join(wanted, name, "left_semi").dropDuplicates([name]).select(*docs.columns)
