"""Splitting comma-separated lines into fields with built-in expressions.

Loan tapes arrive as lines, and files of one batch may carry different headers, so lines are split by
expression rather than by a reader with one fixed schema. Fields are separated by commas outside double
quotes; a quoted field may hold commas and doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a leading comma: a quoted field ("" inside is a quote) or a run of non-commas.
# The line is matched with a comma prepended, so every field, even the first and empty ones, is a
# non-empty match. Possessive quantifiers keep the match of a long quoted field flat.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def raw_fields(line: Column) -> Column:
    """Fields as written, quotes kept."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(x: Column) -> Column:
    """Strip enclosing quotes and undouble inner quotes."""
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(x)


def parse_fields(line: Column) -> Column:
    """Fields with quoting removed; an empty field (quoted or not) is NULL."""
    return F.transform(raw_fields(line), lambda x: F.nullif(unquote(x), F.lit("")))


def parse_header(line: Column) -> Column:
    """Header names with quoting removed, kept as written (an empty name stays empty)."""
    return F.transform(raw_fields(line), unquote)
