"""Classification, flattening and deduplication of consent lines. All lines are made up for the tests."""

import json

from pyspark.sql import functions as F

from stewardry.functions import consent_json as cj
from stewardry.plans.consent_prepare import classified_lines, prepare, schema_findings
from stewardry.plans.replay import typed_rows

GOOD = ('{"id":"11111111-1111-4111-8111-111111111111","phoneNumber":"2025550100","source":"WEB",'
        '"createdAt":"2024-01-01T10:00:00.250Z","busfunctionConsent":{"PROMOTIONAL":{"indicator":true,'
        '"timestamp":"2024-01-01T10:00:00.250Z"}}}')


def _lines(spark, texts):
    rows = [("b1", "f.json", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "batch_id string, file_name string, line_no int, line string")


def _reasons(spark, texts):
    out = classified_lines(_lines(spark, texts)).select("line_no", "reject_reason").collect()
    return {r.line_no: r.reject_reason for r in out}


def test_first_failing_check_wins(spark):
    texts = [
        GOOD,
        GOOD[:40],                                      # truncated
        "",                                             # blank
        "   ",                                          # blanks only
        "[1, 2]",                                       # not an object
        GOOD.replace('"source":"WEB"', '"source":""'),  # empty required field
        GOOD.replace("11111111-1111-4111-8111-111111111111", "00000000-0000-0000-0000-000000000000")
            .replace('"source":"WEB"', '"source":""'),  # zero UUID and empty source: required wins
        GOOD.replace("11111111-1111-4111-8111-111111111111", "00000000-0000-0000-0000-000000000000"),
        GOOD.replace('"indicator":true', '"indicator":"true"'),
        GOOD.replace('"busfunctionConsent":{', '"busfunctionConsent":null,"x":{'),
        GOOD.replace("2024-01-01T10:00:00.250Z\",\"busf", "soon\",\"busf"),   # createdAt not a date
        GOOD.replace('"source":"WEB"', '"source":"   "'),                     # blanks pass
        GOOD.replace('"phoneNumber":"2025550100"', '"phoneNumber":0'),         # 0 is falsy
        GOOD.replace('"source":"WEB"', '"source":"WEB","source":""'),          # repeated key: last wins
        GOOD.replace('"PROMOTIONAL":{"indicator":true,', '"PROMOTIONAL":{'),    # missing indicator
    ]
    got = _reasons(spark, texts)
    assert got == {1: None, 2: "invalid_json", 3: "invalid_json", 4: "invalid_json", 5: "invalid_json",
                   6: "required", 7: "required", 8: "sentinel", 9: "mismatch", 10: "mismatch", 11: None,
                   12: None, 13: "required", 14: "required", 15: "mismatch"}


def test_falsy_required_values(spark):
    falsy = ["0", "0.0", "-0.0", "0e5", "0.000", "false", "[]", "{}", "null", '""']
    other = ["0.5", "1", "1e-9", "true", "[0]", '{"a":0}', "[[]]"]
    texts = ['"0"', '"false"', '"[]"', '" "']
    got = _reasons(spark, [GOOD.replace('"2025550100"', value) for value in falsy + other + texts])
    assert list(got.values()) == ["required"] * len(falsy) + ["mismatch"] * len(other) + [None] * len(texts)


def test_lines_are_valid_when_they_break_no_schema_path(spark):
    event = {name: "x" for name in (*cj.REQUIRED_FIELDS, *cj.OPTIONAL_STRING_FIELDS)} | {"nationalDncRegIndicator": True}
    leaf = {"indicator": True, "timestamp": "x"}
    event[cj.CONSENT_ROOT] = {g: leaf | {"tcpaConsent": {c: leaf for c in cj.TCPA_CHANNELS}} for g in cj.CONSENT_GROUPS}
    texts = [json.dumps(event)]
    for path in cj.CHECKED_PATHS:
        *parents, name = path.split(".")
        for value in ("x", 7, True, None, {}, [], ...):
            changed = json.loads(texts[0])
            holder = changed
            for parent in parents:
                holder = holder[parent]
            holder.pop(name)
            if value is not ...:
                holder[name] = value
            texts.append(json.dumps(changed))
    lines = _lines(spark, texts)
    conforms = {r.line_no: r.conforms for r in schema_findings(lines).collect()}
    assert conforms == {n: reason is None for n, reason in _reasons(spark, texts).items()}
    assert conforms[1] and sum(conforms.values()) == 89


def test_generated_code_is_small_enough_for_the_jit_compiler(spark):
    def stages(node):
        if node.nodeName().startswith("WholeStageCodegen"):
            yield node
        for i in range(node.children().size()):
            yield from stages(node.children().apply(i))

    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows its generated stages before it runs
    try:
        plan = typed_rows(_lines(spark, [GOOD]))._jdf.queryExecution().executedPlan()
        compiler = spark._jvm.org.apache.spark.sql.catalyst.expressions.codegen.CodeGenerator
        sizes = [compiler.compile(stage.doCodeGen()._2())._2().maxMethodCodeSize() for stage in stages(plan)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sizes and max(sizes) <= 8000


def test_schema_paths_are_reported(spark):
    texts = [GOOD.replace('"indicator":true', '"indicator":"true"'),
             GOOD.replace('"phoneNumber":"2025550100",', ""), GOOD]
    rows = {r.line_no: (r.violations, r.conforms) for r in schema_findings(_lines(spark, texts)).collect()}
    assert rows[1] == (["busfunctionConsent.PROMOTIONAL.indicator"], False)
    assert rows[2] == (["phoneNumber"], False)
    assert rows[3] == ([], True)


def test_flatten_and_dedup_keep_latest_per_batch(spark):
    later = GOOD.replace('"createdAt":"2024-01-01T10:00:00.250Z"',
                         '"createdAt":"2024-01-01T10:00:00.250Z","updatedAt":"2024-01-01T11:00:00.504123Z"')
    earlier = GOOD.replace('"createdAt":"2024-01-01T10:00:00.250Z"',
                           '"createdAt":"2024-01-01T10:00:00.250Z","updatedAt":"2024-01-01T11:00:00.504Z"')
    out = prepare(_lines(spark, [earlier, later, "{oops"]))
    prepared = out["prepared"].collect()
    assert [r.line_no for r in prepared] == [2]
    row = prepared[0]
    assert row.busfunctionConsent_PROMOTIONAL_indicator is True
    assert row.busfunctionConsent_SERVICING_indicator is None
    dups = out["duplicates"].collect()
    assert [(d.line_no, d.row_number) for d in dups] == [(1, 2)]
    assert out["rejects"].count() == 1
    total = out["prepared"].count() + out["duplicates"].count() + out["rejects"].count()
    assert total == 3


def test_prepared_columns_are_typed(spark):
    df = prepare(_lines(spark, [GOOD]))["prepared"]
    types = dict(df.dtypes)
    assert types["nationalDncRegIndicator"] == "boolean"
    assert types["busfunctionConsent_SERVICING_tcpaConsent_SMS_indicator"] == "boolean"
    assert types["createdAt"] == "string"
    assert len(df.columns) == 39


def test_split_ranking_equals_plain_ranking(spark):
    from stewardry.plans.consent_prepare import flatten_valid, rank_duplicates
    copies = [GOOD] * 5 + [GOOD.replace('"source":"WEB"', '"source":"APP"')] * 3 + [GOOD.replace(
        '"createdAt":"2024-01-01T10:00:00.250Z"', '"createdAt":"2024-01-01T10:00:00.250Z","updatedAt":"later"')]
    flat = flatten_valid(classified_lines(_lines(spark, copies)))
    cols = ["line_no", "_rank", "_winner_time"]
    plain = rank_duplicates(flat, ["batch_id"]).select(*cols)
    split = rank_duplicates(flat, ["batch_id"], hot_group_rows=0).select(*cols)
    assert sorted(plain.collect()) == sorted(split.collect())
    assert sorted(r._rank for r in plain.collect()) == [1, 1, 2, 2, 3, 3, 4, 5, 6]
    lone = flatten_valid(classified_lines(_lines(spark, [GOOD])))
    assert rank_duplicates(lone, ["batch_id"]).count() == 0


def test_ordinals_are_gap_free_with_sparse_line_numbers(spark):
    from stewardry.operators.ordinal import with_ordinal
    rows = [("b1", "a.json", 1), ("b1", "a.json", 2), ("b1", "b.json", 5), ("b1", "b.json", 9),
            ("b2", "c.json", 1)]
    df = spark.createDataFrame(rows, "batch_id string, file_name string, line_no int")
    got = {(r.file_name, r.line_no): r.ordinal for r in with_ordinal(df, ["batch_id"]).collect()}
    assert got == {("a.json", 1): 1, ("a.json", 2): 2, ("b.json", 5): 3, ("b.json", 9): 4, ("c.json", 1): 1}
    glob = {(r.file_name, r.line_no): r.ordinal for r in with_ordinal(df, []).collect()}
    assert sorted(glob.values()) == [1, 2, 3, 4, 5]


def test_align_keys_marks_absent_and_null(spark):
    from stewardry.plans.consent_prepare import align_keys
    texts = ['{"a": "x", "b": null}', '{"c": {"z": 1, "y": [1, 2]}, "a": true}', "not json"]
    got = {r.line_no: r.fields for r in align_keys(_lines(spark, texts)).collect()}
    assert got[1] == {"a": "x", "b": None, "c": ""}
    assert got[2] == {"a": "true", "b": "", "c": '{"z":1,"y":[1,2]}'}
    assert 3 not in got


def test_aligned_numbers_keep_their_text(spark):
    from stewardry.plans.consent_prepare import align_keys
    long_text = r"\"1.10 \\" * 20_000
    texts = ['{"a": 1.10, "b": [1E2, {"x7": -0.50}, "3.0"], "c": 12345678901234567890.5, "d": "1.10"}',
             '{"a": "\ue0005", "b": "\\uE000", "c": 7, "a": 2.0}', '{"a": "' + long_text + '", "d": 5.0}']
    got = {r.line_no: r.fields for r in align_keys(_lines(spark, texts)).collect()}
    assert got[1] == {"a": "1.10", "b": '[1E2,{"x7":-0.50},"3.0"]', "c": "12345678901234567890.5", "d": "1.10"}
    assert got[2] == {"a": "2.0", "b": "\ue000", "c": "7", "d": ""}
    assert got[3] == {"a": json.loads(f'"{long_text}"'), "b": "", "c": "", "d": "5.0"}


def test_a_rewritten_batch_leaves_no_old_rejects(spark, tmp_path):
    from stewardry.plans.consent_prepare import update_quarantine

    def lines(**batches):
        return spark.createDataFrame([(b, "f.json", i, t) for b, texts in batches.items() for i, t in enumerate(texts)],
                                     "batch_id string, file_name string, line_no int, line string")

    def reasons(found):
        return {(r.batch_id, r.line_no, r.reject_reason) for r in found.collect()}

    folder = str(tmp_path / "quarantine")
    first = update_quarantine(lines(**{"0001": ["not json", "{}"], "0002": ["not json", GOOD]}), folder)
    assert reasons(first) == {("0001", 0, "invalid_json"), ("0001", 1, "required"), ("0002", 0, "invalid_json")}
    assert reasons(update_quarantine(lines(**{"0001": ["{}", GOOD]}), folder)) == {("0001", 0, "required"), ("0002", 0, "invalid_json")}
    assert reasons(update_quarantine(lines(**{"0002": [GOOD]}), folder)) == {("0001", 0, "required")}


def test_outputs_read_the_lines_in_a_short_form(spark):
    from stewardry.plans.consent_prepare import parsed_lines, rank_duplicates

    # Made-up events that differ only in the field that holds the text; a hash that skips nulls is the same for both.
    event = {k: v for k, v in json.loads(GOOD).items() if k not in ("campaignId", "responseKeyword")}
    lines = _lines(spark, [json.dumps({**event, "campaignId": "X"}), json.dumps({**event, "responseKeyword": "X"}), "{oops"])
    parsed = parsed_lines(lines)
    assert [r.line for r in parsed.orderBy("line_no").collect()] == [None, None, "{oops"]
    assert not [c for c in parsed.columns if c.startswith("_")]
    assert rank_duplicates(parsed.where("reject_reason is null"), ["batch_id"]).count() == 0
    assert prepare(lines)["prepared"].count() == 2


def test_checked_paths_are_not_looked_up_one_by_one(spark):
    from stewardry.functions import consent_json as cj

    lines = spark.createDataFrame([(GOOD,)], "line string")
    plan = cj.classify(lines).select("reject_reason")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("variant_get(_event") < 5
