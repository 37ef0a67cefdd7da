"""Field inventory, status moves and masking gaps against plain Python."""

import json
import re
from collections import Counter, defaultdict


from stewardry.plans.consent_prepare import drop_malformed_lines
from stewardry.plans.field_inventory import field_inventory
from stewardry.plans.governance import masking_gaps
from stewardry.plans.loans import loan_csv_cells, loan_roll_rates
from stewardry.sources.tables import read_table


def paths(value, above=()):
    names = {bool: "boolean", str: "string", int: "number", float: "number", type(None): "null", list: "array", dict: "object"}
    for key, member in value.items():
        yield ".".join([*above, key]), names[type(member)]
        if isinstance(member, dict):
            yield from paths(member, (*above, key))


def inventory(rows):
    found = defaultdict(list)
    for r in rows:
        for path, kind in set(paths(json.loads(r["line"]))):
            found[r["batch_id"], r["file_name"], path, kind].append(r["line_no"])
    return {(*k, len(n), min(n)) for k, n in found.items()}


def test_field_inventory(spark, sf0001):
    rows = drop_malformed_lines(spark, sf0001).collect()
    found = field_inventory(read_table(spark, sf0001, "consent_lines")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == inventory(rows)


def test_field_inventory_of_made_up_lines(spark):
    lines = ['{"a": {"b": 1, "c": {"d": []}}, "a.b": 2, "": null, "x\\u002ey": {}}', '{"x": {"y": {"z": true}}, "x": 1.5}', "{}", "[1]", "{", '{"é \\"q": "v.w"}']
    df = spark.createDataFrame([("b", f"f{i % 2}", i, line) for i, line in enumerate(lines)], "batch_id string, file_name string, line_no int, line string")
    kept = [r for r in df.collect() if r["line_no"] not in (3, 4)]
    assert {tuple(r) for r in field_inventory(df).collect()} == inventory(kept)
    assert field_inventory(df.limit(0)).count() == 0


def test_roll_rates(spark, sf001):
    rows = defaultdict(dict)
    for c in loan_csv_cells(spark, sf001).collect():
        rows[c["file_name"], c["line_no"]].setdefault((c["column_name"] or "").strip(" ").upper(), c["value"])
    last = {}
    for _, r in sorted(rows.items()):
        loan, date, status = (r.get(c) for c in ("LOAN_NUM", "REPORT_DATE", "PRIMARY_STATUS"))
        if not {loan, date, status} & {None, "", " ", "None"} and re.fullmatch(r"\d{4}-\d\d-\d\d", date):
            last[date, loan] = status
    dates, moves = sorted({d for d, _ in last}), Counter()
    for date, later in zip(dates, dates[1:]):
        for loan in {n for d, n in last if d in (date, later)}:
            moves[date, later, last.get((date, loan)), last.get((later, loan))] += 1
    found = loan_roll_rates(spark, sf001).collect()
    assert moves and {(str(r["report_date"]), str(r["next_date"]), r["from_status"], r["to_status"]): r["loans"] for r in found} == moves
    shares = defaultdict(float)
    for r in found:
        shares[r["report_date"], r["from_status"]] += r["rate"] or 0
    assert all(abs(s - (k[1] is not None)) < 1e-9 for k, s in shares.items())


def test_masking_gaps(spark):
    ddl = ["ID INT WITH MASKING POLICY G.M_SPII_S COMMENT 'x'", "ID INT", "\tID INT with masking policy G.M_NPII_S", "ID INT With Masking Policy G.OTHER COMMENT 'y'",
           "NAME TEXT", '"ID" INT', "", "ID WITH MASKING POLICY G.A_SPII_N"]
    df = spark.createDataFrame([(f"f{i % 3}", i, line) for i, line in enumerate(ddl)], "file string, line_no int, line string")
    found = {(r["line_no"], r["finding"], r["masking_policy"], r["sensitive_files"]) for r in masking_gaps(df).collect()}
    assert found == {(1, "unmasked", None, 2), (2, "non_sensitive", "G.M_NPII_S", 2), (3, "unclassified", "G.OTHER", 2)}
