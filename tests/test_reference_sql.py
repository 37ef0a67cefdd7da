"""Queries compared row for row with their reference SQL run by DuckDB on the same tables."""

import pytest

from stewardry.plans import events, history_audit, loans
from tests.helpers import assert_same_rows

CASES = [
    (events.event_state_history, events.EVENT_STATE_HISTORY_SQL),
    (history_audit.duplicate_version_keys, history_audit.DUPLICATE_VERSION_KEYS_SQL),
    (history_audit.version_and_current_flag, history_audit.VERSION_AND_CURRENT_FLAG_SQL),
    (history_audit.expiration_ts, history_audit.EXPIRATION_TS_SQL),
    (history_audit.contact_suppression_list, history_audit.CONTACT_SUPPRESSION_LIST_SQL),
    (loans.empty_file_check, loans.EMPTY_FILE_CHECK_SQL),
    (loans.file_inventory, loans.FILE_INVENTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(query(spark, tables), tables, sql)


def test_current_rows_match_sql(spark, sf001):
    from stewardry.plans.history_jobs import current_consent_rows
    assert_same_rows(current_consent_rows(spark, sf001), sf001, history_audit.CURRENT_CONSENT_ROWS_SQL)


def test_event_state_history_counts(spark, sf001):
    df = events.event_state_history(spark, sf001)
    assert df.count() == 8016
    assert df.where("current_yn = 'Y'").count() == 150
