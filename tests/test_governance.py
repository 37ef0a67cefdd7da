"""DDL masking tags, webhook envelopes and lineage manifests on made-up rows."""

from stewardry.plans import governance as G


def test_masking_policy_and_sensitivity(spark):
    rows = [("a.sql", 1, "TAX_ID VARCHAR WITH MASKING POLICY M_SPII_STR COMMENT 'x',"),
            ("a.sql", 2, "BOTH VARCHAR WITH MASKING POLICY M_SPII_NPII_STR,"),
            ("a.sql", 3, "NONE VARCHAR WITH MASKING POLICY M_PCI_STR COMMENT 'y'"),
            ("a.sql", 4, "LOW varchar with masking policy m_spii_str"),
            ("b.sql", 1, "\tTAX_ID NUMBER WITH MASKING POLICY GOV.M_NPII_NUM COMMENT 'z'")]
    ddl = spark.createDataFrame(rows, "file string, line_no int, line string")
    lines = {(r.file, r.line_no): (r.column_name, r.masking_policy) for r in G.masking_policies(ddl).collect()}
    assert lines[("a.sql", 1)] == ("TAX_ID", "M_SPII_STR")
    assert ("a.sql", 4) not in lines
    tags = {r.column_name: (r.sensitivity, r.file) for r in G.sensitivity_tags(ddl).collect()}
    assert tags == {"TAX_ID": ("NON_SENSITIVE", "b.sql"), "BOTH": ("NON_SENSITIVE", "a.sql")}


def test_envelope_finds_ticket_anywhere(spark):
    rows = [("r1", '{"ticket_id": "t1"}'), ("r2", '{"body": {"ticket_id": "t2"}}'),
            ("r3", '{"body": "{\\"ticket_id\\": \\"t3\\"}"}'), ("r4", '{"body": "{not json"}'),
            ("r5", '{"ticket_id": ""}'), ("r6", '{"ticket_id": "t6"'), ("r7", '{"event": "x"}')]
    df = spark.createDataFrame(rows, "request_id string, payload string")
    got = {r.request_id: r.ticket_id for r in G.envelope(df).collect()}
    assert got == {"r1": "t1", "r2": "t2", "r3": "t3", "r4": None, "r5": None, "r6": None, "r7": None}


def test_lineage_bare_and_wrapped(spark):
    entry = '{"transformed_column_name": "id", "description": "", "transformation_logic": null}'
    rows = [("m1", "b", f"[{entry}, {{\"transformed_column_name\": \"x\"}}]"), ("m2", "b", f'{{"_1": [{entry}]}}'),
            ("m3", "b", '{"other": 1}')]
    df = spark.createDataFrame(rows, "manifest_path string, batch_id string, body string")
    got = sorted((r.manifest_path, r.position, r.transformed_column_name, r.description, r.transformation_logic)
                 for r in G.lineage_entries(df).collect())
    assert got == [("m1", 0, "id", "", None), ("m1", 1, "x", None, None), ("m2", 0, "id", "", None)]


def test_freshness_uses_chicago_calendar_date(spark):
    import datetime as dt

    rows = [(1, "edw", "t", dt.datetime(2024, 7, 1, 4, 30)),    # 2024-06-30 23:30 in Chicago (CDT)
            (2, "edw", "t", dt.datetime(2024, 7, 1, 5, 30)),    # 2024-07-01 00:30 in Chicago
            (3, "edw", "T", dt.datetime(2024, 6, 30, 12, 0)),   # other case: another table
            (4, "edw", "t", None)]                              # still running
    audit = spark.createDataFrame(rows, "load_id bigint, schema_name string, table_name string, load_end_time timestamp")
    on_30th = G.freshness(audit, "edw", "t", dt.datetime(2024, 6, 30, 18, 0)).first()
    assert (on_30th.loaded_tables, on_30th.passed) == (1, True)
    on_29th = G.freshness(audit, "edw", "t", dt.datetime(2024, 6, 29, 18, 0)).first()
    assert (on_29th.loaded_tables, on_29th.passed) == (0, False)
    upper = G.freshness(audit, "edw", "T", dt.datetime(2024, 6, 30, 18, 0)).first()
    assert upper.loaded_tables == 1
