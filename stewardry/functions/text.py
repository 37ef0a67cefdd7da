"""Text helpers: cleaning presets, key:value tag lists, labelled lines in free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the "invisible" preset deletes: C0 controls, DEL, zero-width and directional marks, line and
# paragraph separators, narrow no-break and medium math spaces, word joiner and the byte-order mark.
INVISIBLE_CLASS = r"\x{0000}-\x{001F}\x{007F}\x{200B}-\x{200F}\x{2028}\x{2029}\x{202F}\x{205F}\x{2060}\x{FEFF}"

CLEAN_PRESETS = {
    # Deletes invisible characters only (the intent of the cleaning step).
    "invisible": f"[{INVISIBLE_CLASS}]",
    # Deletes everything but ASCII word characters, ASCII white space and the invisible characters
    # (the character class as literally written in the original cleaning step).
    "word_chars": rf"[^A-Za-z0-9_ \t\n\x{{000B}}\f\r{INVISIBLE_CLASS}]",
}


def trim_spaces(value: Column) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.trim(value)


def clean_string(value: Column, preset: str = "invisible") -> Column:
    """Trim spaces, then delete the preset's character class."""
    if preset not in CLEAN_PRESETS:
        raise ValueError(f"unknown preset {preset!r}; expected one of {sorted(CLEAN_PRESETS)}")
    return F.regexp_replace(trim_spaces(value), CLEAN_PRESETS[preset], "")


def labelled_value(text: Column, label: str) -> Column:
    """Rest of the line after the first ``label``, trimmed of white space; NULL when the label is absent."""
    pos = F.instr(text, label)
    rest = F.substring(text, pos + F.lit(len(label)), F.lit(1 << 30))
    line = F.substring_index(rest, "\n", 1)
    return F.when(text.isNotNull() & (pos > 0), F.regexp_replace(line, r"^\s+|\s+$", ""))


def _strip(value: Column) -> Column:
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def tag_pairs(text: Column) -> Column:
    """'k:v, k:v' to a map: pieces without ':' are skipped, each splits at its first colon, key and value
    trimmed, a repeated key keeps its last value. NULL text gives NULL."""
    pieces = F.split(text, ",")
    with_colon = F.filter(pieces, lambda p: F.instr(p, ":") > 0)
    entries = F.transform(
        with_colon,
        lambda p: F.struct(
            _strip(F.substring_index(p, ":", 1)).alias("key"),
            _strip(F.substring(p, F.instr(p, ":") + 1, F.lit(1 << 30))).alias("value"),
        ),
    )
    return F.when(text.isNotNull(), F.map_from_entries(entries))
