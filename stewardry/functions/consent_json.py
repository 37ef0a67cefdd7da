"""Validation and flattening of consent events held as raw JSON lines.

Each line is parsed once into a ``VARIANT``. A variant keeps JSON types, so a number is never mistaken
for a string, an absent path is SQL NULL and a JSON null is a variant of type ``VOID``. All checks are
built-in expressions over that variant, so they run inside the JVM with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VARIANT_COL = "_event"

# The all-zero UUID some producers send when they have no id.
ZERO_UUID = "00000000-0000-0000-0000-000000000000"

# Root fields every event must carry as non-empty strings.
REQUIRED_FIELDS = ("id", "phoneNumber", "source", "createdAt")

# Optional root fields that must be strings (or JSON null) when present.
OPTIONAL_STRING_FIELDS = (
    "sourceChannel", "phoneTypeName", "contactStatus", "smsCode", "ipAddress", "customerName", "roleType",
    "appId", "uaiId", "campaignId", "responseKeyword", "teamMemberId", "sourceScreenName",
    "customerAccountLookupId", "correlationId", "ext_updated_at", "contactStatusChangeTimestamp",
    "updatedAt", "deletedAt",
)

CONSENT_ROOT = "busfunctionConsent"
CONSENT_GROUPS = ("PROMOTIONAL", "SERVICING")
TCPA_CHANNELS = ("DIALER", "SMS")

REJECT_REASONS = ("invalid_json", "required", "sentinel", "mismatch")


def _consent_leaf_paths() -> list[tuple[str, str]]:
    """(JSON path, type) of the nested consent leaves, in prepared-column order."""
    leaves = []
    for group in CONSENT_GROUPS:
        base = f"{CONSENT_ROOT}.{group}"
        leaves += [(f"{base}.indicator", "boolean"), (f"{base}.timestamp", "string")]
        for channel in TCPA_CHANNELS:
            leaves += [(f"{base}.tcpaConsent.{channel}.indicator", "boolean"),
                       (f"{base}.tcpaConsent.{channel}.timestamp", "string")]
    return leaves


# Prepared columns: (column name, JSON path, Spark type). The name is the path joined with '_'.
PREPARED_COLUMNS: list[tuple[str, str, str]] = (
    [("id", "id", "string"), ("phoneNumber", "phoneNumber", "string"),
     ("sourceChannel", "sourceChannel", "string"),
     ("nationalDncRegIndicator", "nationalDncRegIndicator", "boolean")]
    + [(path.replace(".", "_"), path, kind) for path, kind in _consent_leaf_paths()]
    + [(name, name, "string") for name in (
        "phoneTypeName", "contactStatus", "smsCode", "ipAddress", "customerName", "roleType", "appId",
        "uaiId", "campaignId", "responseKeyword", "teamMemberId", "sourceScreenName",
        "customerAccountLookupId", "source", "correlationId", "ext_updated_at",
        "contactStatusChangeTimestamp", "createdAt", "updatedAt", "deletedAt")]
)
PREPARED_NAMES = [name for name, _, _ in PREPARED_COLUMNS]

# The eleven timestamp strings of a prepared row.
PREPARED_TIMESTAMPS = [name for name, path, kind in PREPARED_COLUMNS
                       if kind == "string" and (path.endswith(".timestamp") or name in (
                           "ext_updated_at", "contactStatusChangeTimestamp", "createdAt", "updatedAt",
                           "deletedAt"))]
# Business columns: everything but the id and the timestamps (24 columns).
PREPARED_BUSINESS = [n for n in PREPARED_NAMES if n != "id" and n not in PREPARED_TIMESTAMPS]


def parse(line: Column) -> Column:
    """Line to VARIANT, NULL when it is not exactly one JSON value.

    The parser stops after the first value, so the line is parsed as the only element of an array: anything
    that follows the value breaks the array or adds an element.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    return F.when(F.variant_get(wrapped, "$[1]", "variant").isNull(), F.variant_get(wrapped, "$[0]", "variant"))


def is_single_object(line: Column, event: Column) -> Column:
    """True when the whole line is one JSON object (not blank, truncated, an array or a scalar)."""
    return F.coalesce(
        event.isNotNull()
        & line.rlike(r"^[ \t\r\n]*\{")
        & line.rlike(r"\}[ \t\r\n]*$")
        # A bracket after a brace could close the wrapping array early; as an object's member it could not.
        & F.when(line.rlike(r"\}[ \t\r\n]*\]"), F.try_parse_json(F.concat(F.lit('{"a":'), line, F.lit("}"))).isNotNull())
        .otherwise(F.lit(True)),
        F.lit(False),
    )


def _checked_paths() -> list[str]:
    """Every path whose JSON type a rule looks at."""
    paths = list(REQUIRED_FIELDS) + ["nationalDncRegIndicator"] + list(OPTIONAL_STRING_FIELDS) + [CONSENT_ROOT]
    for group in CONSENT_GROUPS:
        gpath = f"{CONSENT_ROOT}.{group}"
        paths += [gpath, f"{gpath}.indicator", f"{gpath}.timestamp", f"{gpath}.tcpaConsent"]
        for channel in TCPA_CHANNELS:
            cpath = f"{gpath}.tcpaConsent.{channel}"
            paths += [cpath, f"{cpath}.indicator", f"{cpath}.timestamp"]
    return paths


CHECKED_PATHS = _checked_paths()
_TYPE_COLS = {path: f"_t{i}" for i, path in enumerate(CHECKED_PATHS)}


def _checked_members() -> dict[str, list[str]]:
    """The checked members of every object that has some, outer objects first; '' is the event itself."""
    members: dict[str, list[str]] = {}
    for path in CHECKED_PATHS:
        parent, _, name = path.rpartition(".")
        members.setdefault(parent, []).append(name)
    return members


_MEMBERS = _checked_members()
_OBJECT_COLS = {path: f"_o{i}" for i, path in enumerate(_MEMBERS)}


def _value(path: str) -> Column:
    """The value at a checked path as a variant, read from the members of its parent."""
    parent, _, name = path.rpartition(".")
    return F.col(f"{_OBJECT_COLS[parent]}.{name}") if path else F.col(VARIANT_COL)


def _get_as(path: str, kind: str) -> Column:
    return F.try_variant_get(_value(path), "$", kind)


def _type_expr(path: str) -> Column:
    """The type name; of objects with checked members only ``OBJECT``, as their members have types of their own."""
    kind = F.schema_of_variant(_value(path))
    return F.when(F.col(_OBJECT_COLS[path]).isNotNull(), F.lit("OBJECT")).otherwise(kind) if path in _MEMBERS else kind


def _type(path: str) -> Column:
    """Type name of the value at a path: STRING, BOOLEAN, BIGINT, OBJECT<...>, VOID; NULL when absent.

    Read from the per-path type columns added by :func:`with_event`, so each path is inspected once per
    line however many rules use it.
    """
    return F.col(_TYPE_COLS[path])


def _is_object(path: str) -> Column:
    return F.coalesce(_type(path).startswith("OBJECT"), F.lit(False))


def _present(path: str) -> Column:
    return _type(path).isNotNull()


def _type_not_in(path: str, *types: str) -> Column:
    return ~F.coalesce(_type(path).isin(*types), F.lit(False))


# What is falsy besides absent values and empty strings, as JSON text.
FALSY_TEXT = r"^(false|-?0(\.0+)?(E-?[0-9]+)?|\[\]|\{\})$"


def falsy(path: str) -> Column:
    """True when the value is falsy: absent, JSON null, "", 0, false, [] or {}. A string of blanks is truthy."""
    text = _get_as(path, "string")
    return F.when(_type(path) == "STRING", text == "").otherwise(text.isNull() | text.rlike(FALSY_TEXT))


def any_other(types: list[Column], *allowed: str) -> Column:
    """True when a type is neither NULL nor one of ``allowed``.

    One call for many paths keeps the generated code small: the JIT compiler leaves out methods that are too large, and
    these then run many times slower.
    """
    return F.size(F.array_except(F.array(*types), F.array(*[F.lit(t) for t in allowed], F.lit(None).cast("string")))) > 0


def has_mismatch() -> Column:
    """True when one of the :func:`schema_rules` without presence is broken, for events whose required fields are not falsy.

    A path has a type only where its parent is an object, so the parents need no look of their own.
    """
    objects = [path for path in _MEMBERS if path]
    # Objects with an indicator and a timestamp must have both.
    pairs = [F.when(F.col(_OBJECT_COLS[path]).isNotNull(), F.concat_ws(" ", _type(f"{path}.indicator"), _type(f"{path}.timestamp")))
             for path in objects if "indicator" in _MEMBERS[path]]
    return (any_other([_type(name) for name in (*REQUIRED_FIELDS, *OPTIONAL_STRING_FIELDS)], "STRING", "VOID")
            | any_other([_type("nationalDncRegIndicator")], "BOOLEAN", "VOID")
            | any_other([*[_type(path) for path in objects], *pairs], "OBJECT", "BOOLEAN STRING"))


def schema_rules(include_presence: bool = True) -> list[tuple[str, Column]]:
    """(path, broken) pairs of the record contract, evaluated on the parsed line.

    A rule under a nested object is only checked when every parent is present and an object.
    """
    rules: list[tuple[str, Column]] = []
    for name in REQUIRED_FIELDS:
        broken = _type_not_in(name, "STRING")
        if not include_presence:
            broken = _present(name) & broken
        rules.append((name, broken))
    rules.append(("nationalDncRegIndicator",
                  _present("nationalDncRegIndicator") & _type_not_in("nationalDncRegIndicator", "BOOLEAN", "VOID")))
    for name in OPTIONAL_STRING_FIELDS:
        rules.append((name, _present(name) & _type_not_in(name, "STRING", "VOID")))

    def object_rule(path: str, parent_ok: Column) -> Column:
        return parent_ok & _present(path) & ~_is_object(path)

    def leaf_rules(path: str, ok: Column) -> None:
        rules.append((f"{path}.indicator", ok & _type_not_in(f"{path}.indicator", "BOOLEAN")))
        rules.append((f"{path}.timestamp", ok & _type_not_in(f"{path}.timestamp", "STRING")))

    root_ok = _is_object(CONSENT_ROOT)
    rules.append((CONSENT_ROOT, object_rule(CONSENT_ROOT, F.lit(True))))
    for group in CONSENT_GROUPS:
        gpath = f"{CONSENT_ROOT}.{group}"
        rules.append((gpath, object_rule(gpath, root_ok)))
        g_ok = root_ok & _is_object(gpath)
        leaf_rules(gpath, g_ok)
        tpath = f"{gpath}.tcpaConsent"
        rules.append((tpath, object_rule(tpath, g_ok)))
        t_ok = g_ok & _is_object(tpath)
        for channel in TCPA_CHANNELS:
            cpath = f"{tpath}.{channel}"
            rules.append((cpath, object_rule(cpath, t_ok)))
            leaf_rules(cpath, t_ok & _is_object(cpath))
    return rules


def violations(include_presence: bool = True) -> Column:
    """Sorted, distinct paths whose rule is broken."""
    flagged = F.array(*[F.when(broken, F.lit(path)) for path, broken in schema_rules(include_presence)])
    return F.array_sort(F.array_distinct(F.filter(flagged, lambda p: p.isNotNull())))


def with_event(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed VARIANT column and the type of every checked path.

    Looking up one path searches the whole event, so every object gives all its checked members at once. The steps
    are separate projections: the optimizer does not merge a projection into one that would repeat a costly
    expression, so each line is parsed once and each path typed once.
    """
    parsed = df.withColumn(VARIANT_COL, parse(F.col(line_col)))
    for path, names in _MEMBERS.items():
        members = ", ".join(f"{name}: variant" for name in names)
        parsed = parsed.withColumn(_OBJECT_COLS[path], F.try_variant_get(_value(path), "$", f"struct<{members}>"))
    return parsed.withColumns({col: _type_expr(path) for path, col in _TYPE_COLS.items()})


def drop_type_columns(df: DataFrame) -> DataFrame:
    """Remove the helper columns added by :func:`with_event` except the event itself."""
    return df.drop(*_TYPE_COLS.values(), *_OBJECT_COLS.values())


def reject_reason(line_col: str = "line") -> Column:
    """First failing check, in order invalid_json, required, sentinel, mismatch; NULL when valid.

    Needs the column added by :func:`with_event`.
    """
    event = F.col(VARIANT_COL)
    required_broken = F.array_contains(F.array(*[falsy(name) for name in REQUIRED_FIELDS]), True)
    sentinel = _get_as("id", "string") == ZERO_UUID
    return (
        F.when(~is_single_object(F.col(line_col), event), F.lit("invalid_json"))
        .when(required_broken, F.lit("required"))
        .when(sentinel, F.lit("sentinel"))
        .when(has_mismatch(), F.lit("mismatch"))
    )


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` computed once per row, even when later filters test it.

    A filter on a plain projected column is pushed below the projection with the expression substituted,
    which would repeat a large expression (and everything it reads) at every use. Producing the value
    from a one-element ``explode`` keeps the filter above it.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def classify(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reject_reason`` (NULL when valid) and keep the parsed event for flattening."""
    return drop_type_columns(evaluate_once(with_event(df, line_col), "reject_reason", reject_reason(line_col)))


def _prepared_type() -> str:
    """The nested type that holds every prepared path."""
    tree: dict = {}
    for _, path, kind in PREPARED_COLUMNS:
        *parents, leaf = path.split(".")
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = kind

    def text(node: dict | str) -> str:
        return node if isinstance(node, str) else f"struct<{','.join(f'{name}:{text(child)}' for name, child in node.items())}>"

    return text(tree)


def flatten(df: DataFrame, keep: list[str]) -> DataFrame:
    """Project ``keep`` plus the 36 prepared columns, NULL when any part of a path is absent or null.

    They are lifted from the parsed event in one pass over it; needs the column added by :func:`with_event`.
    """
    # Produced apart, so that the code for the columns is a method of its own that the JIT compiler takes.
    lifted = evaluate_once(df.select(*keep, VARIANT_COL), "_lifted", F.expr(f"try_variant_get({VARIANT_COL}, '$', '{_prepared_type()}')"))
    return lifted.select(*keep, *[F.col(f"_lifted.{path}").alias(name) for name, path, _ in PREPARED_COLUMNS])
