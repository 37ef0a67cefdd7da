"""Typing of prepared consent rows into history form, and small scalar helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.consent_json import PREPARED_COLUMNS

# ISO-8601 UTC text: date, 'T' (or a blank), time, 0-9 fraction digits, optional 'Z'.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{0,9})?Z?$"
# An optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def utc_timestamp(instant: dt.datetime) -> Column:
    """Literal timestamp; an instant without a zone is in UTC, whatever zone this machine is in."""
    return F.lit(instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def parse_utc_timestamp(text: Column) -> Column:
    """ISO-8601 UTC text to a timestamp truncated to microseconds; NULL when it does not parse."""
    return F.when(text.rlike(ISO_UTC_PATTERN), text.try_cast("timestamp"))


def parse_bigint(text: Column) -> Column:
    """Sign and digits within 64 bits to a bigint ('0123' is 123); anything else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def flag_to_yn(flag: Column) -> Column:
    """true to 'Y', false to 'N', NULL stays NULL."""
    return F.when(flag.isNull(), F.lit(None).cast("string")).when(flag, F.lit("Y")).otherwise(F.lit("N"))


def truncate_to_second(ts: Column) -> Column:
    """Timestamp truncated to whole seconds."""
    return F.date_trunc("second", ts)


def expiration_from_next(next_ts: Column) -> Column:
    """One millisecond before the start second of the next version."""
    return F.date_trunc("second", next_ts) - F.expr("INTERVAL 1 MILLISECOND")


def camel_to_snake(name: str) -> str:
    """camelCase name to snake_case."""
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i > 0 and not name[i - 1].isupper():
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


# Explicit renames from prepared names to history names; other names go from camel case to snake case.
HISTORY_RENAMES = {
    "nationalDncRegIndicator": "national_dnc_yn",
    "phoneNumber": "phone_no",
    "phoneTypeName": "phone_type",
    "smsCode": "sms_cd",
    "appId": "application_id",
    "uaiId": "uai_id",
    "ext_updated_at": "external_update_ts",
    "contactStatusChangeTimestamp": "contact_status_update_ts",
    "updatedAt": "update_ts",
    "deletedAt": "delete_ts",
}
for _group, _short in (("PROMOTIONAL", "promo"), ("SERVICING", "servicing")):
    _base = f"busfunctionConsent_{_group}"
    HISTORY_RENAMES[f"{_base}_indicator"] = f"{_short}_consent_yn"
    HISTORY_RENAMES[f"{_base}_timestamp"] = f"{_short}_consent_ts"
    for _channel in ("DIALER", "SMS"):
        HISTORY_RENAMES[f"{_base}_tcpaConsent_{_channel}_indicator"] = f"{_short}_{_channel.lower()}_consent_yn"
        HISTORY_RENAMES[f"{_base}_tcpaConsent_{_channel}_timestamp"] = f"{_short}_{_channel.lower()}_consent_ts"

BIGINT_IDS = ("application_id", "uai_id", "customer_account_lookup_id")

# The 44 columns of the stored history, in table order.
HISTORY_COLUMNS = [
    "id", "phone_no", "source_channel", "national_dnc_yn",
    "promo_consent_yn", "promo_consent_ts", "promo_dialer_consent_yn", "promo_dialer_consent_ts",
    "promo_sms_consent_yn", "promo_sms_consent_ts", "servicing_consent_yn", "servicing_consent_ts",
    "servicing_dialer_consent_yn", "servicing_dialer_consent_ts", "servicing_sms_consent_yn",
    "servicing_sms_consent_ts", "phone_type", "contact_status", "sms_cd", "ip_address", "customer_name",
    "role_type", "application_id", "uai_id", "campaign_id", "response_keyword", "team_member_id",
    "source_screen_name", "customer_account_lookup_id", "source", "correlation_id", "external_update_ts",
    "contact_status_update_ts", "effective_ts", "update_ts", "delete_ts", "created_by", "record_created_ts",
    "update_by", "record_update_ts", "expiration_ts", "current_yn", "YEAR_EFFECTIVE_TIMESTAMP",
    "MONTH_EFFECTIVE_TIMESTAMP",
]
# Columns a typed batch row carries (the history columns before the audit stamps), plus year and month.
TYPED_COLUMNS = HISTORY_COLUMNS[:36] + ["YEAR_EFFECTIVE_TIMESTAMP", "MONTH_EFFECTIVE_TIMESTAMP"]

# The six consent flags (national_dnc_yn is not one of them).
CONSENT_FLAGS = ["promo_consent_yn", "promo_dialer_consent_yn", "promo_sms_consent_yn",
                 "servicing_consent_yn", "servicing_dialer_consent_yn", "servicing_sms_consent_yn"]
ALL_FLAGS = ["national_dnc_yn"] + CONSENT_FLAGS

_HISTORY_TIMESTAMPS = {c for c in HISTORY_COLUMNS[:36] if c.endswith("_ts")}
# Business columns of a version: all but id and timestamps (24, phone_no first).
BUSINESS_COLUMNS = [c for c in HISTORY_COLUMNS[:36] if c != "id" and c not in _HISTORY_TIMESTAMPS]
# The same without the key (23 attributes).
ATTRIBUTE_COLUMNS = [c for c in BUSINESS_COLUMNS if c != "phone_no"]


def history_name(prepared: str) -> str:
    """History column name of a prepared column."""
    return HISTORY_RENAMES.get(prepared, camel_to_snake(prepared))


def typed_columns() -> list[Column]:
    """Expressions from prepared columns to the typed history columns (without stamps and versioning)."""
    exprs: dict[str, Column] = {}
    for name, _, kind in PREPARED_COLUMNS:
        if name == "createdAt":
            continue
        target = history_name(name)
        col = F.col(name)
        if kind == "boolean":
            exprs[target] = flag_to_yn(col)
        elif target in BIGINT_IDS:
            exprs[target] = parse_bigint(col)
        elif target.endswith("_ts"):
            exprs[target] = parse_utc_timestamp(col)
        else:
            exprs[target] = col
    exprs["effective_ts"] = F.coalesce(exprs["update_ts"], parse_utc_timestamp(F.col("createdAt")))
    exprs["YEAR_EFFECTIVE_TIMESTAMP"] = F.year(exprs["effective_ts"])
    exprs["MONTH_EFFECTIVE_TIMESTAMP"] = F.month(exprs["effective_ts"])
    return [exprs[c].alias(c) for c in TYPED_COLUMNS]


def to_history_types(prepared: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Prepared rows to typed history rows: Y/N flags, bigint ids, parsed timestamps, effective time."""
    return prepared.select(*[F.col(c) for c in keep], *typed_columns())
