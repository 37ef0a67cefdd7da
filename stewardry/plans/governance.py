"""Governance tables from text: column sensitivity from DDL, tag requests from tickets and webhook calls,
column lineage from manifests, and the freshness check that gates a dated export."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.functions.text import labelled_value, tag_pairs
from stewardry.functions.typing import utc_timestamp
from stewardry.operators.contracts import column_attributes
from stewardry.sources.sinks import fresh_dir, written, written_json
from stewardry.sources.tables import read_table

MASKING_MARKER = "WITH MASKING POLICY"
NON_SENSITIVE_MARK = "_NPII_"
SENSITIVE_MARK = "_SPII_"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# ---------------------------------------------------------------- DDL masking policies


def masking_policies(ddl: DataFrame) -> DataFrame:
    """Lines declaring a masking policy: column name (first token before the marker) and policy (text
    after the marker up to the first COMMENT, trimmed)."""
    marked = ddl.where(F.col("line").contains(MASKING_MARKER))
    before = F.substring_index(F.col("line"), MASKING_MARKER, 1)
    after = F.substring(F.col("line"), F.instr(F.col("line"), MASKING_MARKER) + len(MASKING_MARKER), 1 << 30)
    return marked.select(
        "file", "line_no",
        F.regexp_extract(before, r"^\s*(\S+)", 1).alias("column_name"),
        _strip(F.substring_index(after, "COMMENT", 1)).alias("masking_policy"))


def sensitivity(policy: Column) -> Column:
    """NON_SENSITIVE for a policy marked non-sensitive, else SENSITIVE when marked sensitive, else NULL."""
    return (F.when(policy.contains(NON_SENSITIVE_MARK), F.lit("NON_SENSITIVE"))
            .when(policy.contains(SENSITIVE_MARK), F.lit("SENSITIVE")))


def sensitivity_tags(ddl: DataFrame) -> DataFrame:
    """One tag per column name: the tagged line that is last by (file, line_no) wins."""
    tagged = masking_policies(ddl).withColumn("sensitivity", sensitivity(F.col("masking_policy"))).where(
        F.col("sensitivity").isNotNull())
    last = tagged.groupBy("column_name").agg(
        F.max_by(F.struct("masking_policy", "sensitivity", "file", "line_no"), F.struct("file", "line_no")).alias("_t"))
    return last.select("column_name", "_t.masking_policy", "_t.sensitivity", "_t.file", "_t.line_no")


def masking_policy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column and masking policy of every DDL line that declares one."""
    return masking_policies(read_table(spark, tables_dir, "ddl_lines"))


def column_sensitivity_tags(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table of one sensitivity tag per column name from the DDL scripts."""
    return written(sensitivity_tags(read_table(spark, tables_dir, "ddl_lines")), out_dir or fresh_dir(spark, "column-tags"))


def masking_gaps(ddl: DataFrame) -> DataFrame:
    """Lines that leave a column unmasked, or mask it more weakly, although some script declares its name sensitive.

    Here the marker counts in any case. A line's column is its first word, whether or not the line declares one.
    """
    rest = F.regexp_extract("line", f"(?is){MASKING_MARKER}(.*)", 1)
    lines = ddl.select("file", "line_no", F.regexp_extract("line", r"^\s*(\S+)", 1).alias("column_name"),
                       F.when(F.upper("line").contains(MASKING_MARKER), _strip(F.substring_index(rest, "COMMENT", 1))).alias("masking_policy"))
    lines = lines.withColumn("_level", F.coalesce(sensitivity(F.col("masking_policy")), F.lit("")))
    names = lines.where("_level = 'SENSITIVE'").groupBy("column_name").agg(F.countDistinct("file").alias("sensitive_files"))
    finding = (F.when(F.col("masking_policy").isNull(), "unmasked").when(F.col("_level") == "NON_SENSITIVE", "non_sensitive")
               .otherwise("unclassified"))
    return (lines.where("_level != 'SENSITIVE'").join(names, "column_name")
            .select("file", "line_no", "column_name", finding.alias("finding"), "masking_policy", "sensitive_files"))


def masking_gap_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the gaps in the masking that the DDL scripts declare."""
    return written(masking_gaps(read_table(spark, tables_dir, "ddl_lines")), out_dir or fresh_dir(spark, "masking-gaps"))


# ---------------------------------------------------------------- tickets and webhook calls


def description_parts(desc: Column) -> list[Column]:
    """Database, table and tag pairs from a ticket description."""
    return [labelled_value(desc, "Database:").alias("database"),
            labelled_value(desc, "Table:").alias("table_name"),
            tag_pairs(labelled_value(desc, "Tags:")).alias("tags")]


def ticket_fields(tickets: DataFrame) -> DataFrame:
    """Ticket identity with the database, table and tags of its description."""
    return tickets.select("ticket_id", "number", "priority", F.col("sys_created_by").alias("requested_by"),
                          *description_parts(F.col("description")))


def ticket_tag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database, table and tag pairs of every ticket."""
    return ticket_fields(read_table(spark, tables_dir, "tickets"))


def envelope(events: DataFrame) -> DataFrame:
    """Add ``ticket_id`` (from the body when there is one, a string body parsed as JSON, else the root;
    empty or absent gives NULL) and ``_unparsable`` (the payload or a string body is not JSON)."""
    v = F.try_parse_json(F.col("payload"))
    parsed = events.withColumn("_v", v).withColumn("_body_type", F.expr("schema_of_variant(variant_get(_v, '$.body'))"))
    body_text = F.expr("try_variant_get(_v, '$.body', 'string')")
    target = (F.when(F.col("_body_type") == "STRING", F.try_parse_json(body_text))
              .when(F.col("_body_type").isNotNull(), F.expr("variant_get(_v, '$.body')"))
              .otherwise(F.col("_v")))
    with_target = parsed.withColumn("_target", target)
    raw_id = F.expr("try_variant_get(_target, '$.ticket_id', 'string')")
    unparsable = F.col("_v").isNull() | ((F.col("_body_type") == "STRING") & F.col("_target").isNull())
    return with_target.withColumn("ticket_id", F.when(raw_id != "", raw_id)).withColumn(
        "_unparsable", unparsable).drop("_v", "_body_type", "_target")


def request_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket id and handler status code of every webhook call."""
    e = envelope(read_table(spark, tables_dir, "webhook_events"))
    status = (F.when(F.col("_unparsable"), F.lit(500)).when(F.col("ticket_id").isNull(), F.lit(400))
              .otherwise(F.lit(200)))
    return e.select("request_id", "received_at", "ticket_id", status.alias("status_code"))


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Webhook calls left-joined to their ticket (ticket ids compare exactly)."""
    e = envelope(read_table(spark, tables_dir, "webhook_events"))
    tickets = read_table(spark, tables_dir, "tickets").select(
        F.col("ticket_id").alias("_tid"), "number", "priority", "sys_created_by", "description")
    return e.join(tickets, F.col("ticket_id") == F.col("_tid"), "left")


def webhook_ticket_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every webhook call with its ticket: found, unknown or missing."""
    j = _lookup(spark, tables_dir)
    lookup = (F.when(F.col("ticket_id").isNull() | F.col("_unparsable"), F.lit("missing"))
              .when(F.col("_tid").isNull(), F.lit("unknown")).otherwise(F.lit("found")))
    found = lookup == "found"
    return j.select("request_id", "received_at", "ticket_id", lookup.alias("lookup"),
                    *[F.when(found, F.col(c)).alias(c) for c in ("number", "priority", "sys_created_by", "description")])


def tag_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tag request per webhook call; the ticket's fields only when the call resolves (status 200)."""
    j = _lookup(spark, tables_dir)
    status = (F.when(F.col("_unparsable"), F.lit(500)).when(F.col("ticket_id").isNull(), F.lit(400))
              .when(F.col("_tid").isNull(), F.lit(500)).otherwise(F.lit(200)))
    j = j.withColumn("status_code", status).select(
        "request_id", "received_at", "ticket_id", "status_code", "priority",
        F.col("sys_created_by").alias("requested_by"), F.col("number").alias("ticket_number"),
        *description_parts(F.col("description")))
    ok = F.col("status_code") == 200
    return j.select(
        "request_id", "received_at", "ticket_id", "status_code",
        *[F.when(ok, F.col(c)).alias(c) for c in ("database", "table_name", "tags", "priority", "requested_by",
                                                  "ticket_number")])


def request_documents(requests: DataFrame) -> DataFrame:
    """The JSON request sent on for each resolved call."""
    return requests.where(F.col("status_code") == 200).select(
        "request_id", F.to_json(F.struct("ticket_id", "database", "table_name", "tags", "priority", "requested_by",
                                         "ticket_number")).alias("document"))


def ticket_tag_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn webhook calls into tag requests; a JSON document for each that resolves is written to ``out_dir``."""
    requests = tag_requests(spark, tables_dir)
    request_documents(requests).select("document").write.text(out_dir or fresh_dir(spark, "tag-requests"))
    return requests


def current_tags(requests: DataFrame) -> DataFrame:
    """The tags that each table carries after all accepted ``requests``, with the request that last set each.

    Requests apply by time of arrival, then request and ticket id. A later value replaces an earlier one, and
    nothing is removed. Requests that name no database or table are left out.
    """
    named = requests.where((F.col("status_code") == 200) & (F.col("database") != "") & (F.col("table_name") != ""))
    tags = named.select("*", F.explode("tags").alias("tag_key", "tag_value"))
    last = tags.groupBy("database", "table_name", "tag_key").agg(F.max_by(
        F.struct("tag_value", "ticket_number", "requested_by", "received_at"),
        F.struct("received_at", "request_id", "ticket_id", "tag_value")).alias("_t"))
    return last.select("database", "table_name", "tag_key", "_t.*")


def table_tag_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table of access tags that every table now carries."""
    return written(current_tags(tag_requests(spark, tables_dir)), out_dir or fresh_dir(spark, "table-tags"))


# ---------------------------------------------------------------- lineage manifests


def lineage_entries(manifests: DataFrame) -> DataFrame:
    """One row per manifest entry; the body is an array or an object holding it under '_1'."""
    v = manifests.withColumn("_v", F.try_parse_json(F.col("body")))
    root_type = F.expr("schema_of_variant(_v)")
    arr = (F.when(root_type.startswith("ARRAY"), F.col("_v"))
           .when(root_type.startswith("OBJECT"), F.expr("variant_get(_v, '$._1')")))
    entries = v.withColumn("_arr", arr)
    listed = entries.select("manifest_path", "batch_id",
                            F.expr("try_variant_get(_arr, '$', 'array<variant>')").alias("_entries"))
    exploded = listed.select("manifest_path", "batch_id", F.posexplode("_entries").alias("position", "_e"))

    def field(name: str) -> Column:
        return F.expr(f"try_variant_get(_e, '$.{name}', 'string')").alias(name)

    return exploded.select("manifest_path", "batch_id", F.col("position").cast("int").alias("position"),
                           field("transformed_column_name"), field("description"), field("transformation_logic"))


def lineage_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all column lineage manifests as one table of documented columns, in JSON lines."""
    return written_json(lineage_entries(read_table(spark, tables_dir, "lineage_manifests")), fresh_dir(spark, "lineage"))


# ---------------------------------------------------------------- data dictionary

# The table whose columns the lineage manifests describe.
LINEAGE_TABLE = "CONSENT_HISTORY"


def dictionary(assets: DataFrame, relations: DataFrame, attributes: DataFrame, lineage: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per catalog table and column: type, nullability, description, lineage and sensitivity.

    Tables are the targets of relations and columns their sources. An asset listed more than once counts with
    its greatest name. Columns without a type, lineage entry or tag still appear.
    """
    known = assets.groupBy("id").agg(F.max(F.struct("name", "domain_id", "community_id")).alias("_a")).select("id", "_a.*")
    tables = known.select(F.col("id").alias("table_id"), F.col("name").alias("table_name"), "domain_id", "community_id")
    links = relations.select(F.col("target_id").alias("table_id"), F.col("source_id").alias("column_id")).distinct()
    columns = column_attributes(known, attributes).withColumnRenamed("asset_id", "column_id")

    name = F.upper(F.trim("transformed_column_name"))
    newest = lineage.groupBy(name.alias("column_name")).agg(F.max_by(
        F.struct("description", "transformation_logic"), F.struct("batch_id", "manifest_path", "position")).alias("_l"))
    newest = newest.select(F.lit(LINEAGE_TABLE).alias("table_name"), "column_name", F.col("_l.description").alias("_described"),
                           "_l.transformation_logic")
    return (links.join(tables, "table_id").join(columns, "column_id")
            .join(newest, ["table_name", "column_name"], "left")
            .join(tags.select("column_name", "sensitivity"), "column_name", "left")
            .select("table_id", "column_id", "table_name", "domain_id", "community_id", "position", "column_name", "data_type",
                    "nullable", F.coalesce("_described", "description").alias("description"), "transformation_logic", "sensitivity"))


def data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of every catalog table with what is known about it."""
    catalog = [read_table(spark, tables_dir, f"catalog_{part}") for part in ("assets", "relations", "attributes")]
    return dictionary(*catalog, lineage_table(spark, tables_dir), sensitivity_tags(read_table(spark, tables_dir, "ddl_lines")))


# ---------------------------------------------------------------- freshness and export

# Defaults of the freshness check: the history table of the consent schema, checked at a fixed instant.
DEFAULT_SCHEMA = "edw"
DEFAULT_TABLE = "consent_history"
DEFAULT_NOW = dt.datetime(2024, 6, 30, 18, 0, 0)
LOCAL_ZONE = "America/Chicago"


def freshness(load_audit: DataFrame, schema_name: str, table_name: str, now: dt.datetime) -> DataFrame:
    """Whether the table finished loading on today's Chicago calendar date (status is not consulted)."""
    today = F.to_date(F.from_utc_timestamp(utc_timestamp(now), LOCAL_ZONE))
    ended = F.to_date(F.from_utc_timestamp(F.col("load_end_time"), LOCAL_ZONE))
    rows = load_audit.where((F.col("schema_name") == schema_name) & (F.col("table_name") == table_name)
                            & F.col("load_end_time").isNotNull() & (ended == today))
    counted = rows.agg(F.count_distinct("table_name").alias("loaded_tables"))
    return counted.withColumn("passed", F.col("loaded_tables") > 0)


def load_freshness_check(spark: SparkSession, tables_dir: str, schema_name: str = DEFAULT_SCHEMA,
                         table_name: str = DEFAULT_TABLE, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Whether the named table finished loading on today's Chicago date."""
    return freshness(read_table(spark, tables_dir, "load_audit"), schema_name, table_name, now)


def export_folder(now: dt.datetime) -> str:
    """Chicago calendar date of ``now`` (UTC unless it has a zone) as yyyyMMdd."""
    instant = now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(ZoneInfo(LOCAL_ZONE)).strftime("%Y%m%d")


def dated_export(spark: SparkSession, tables_dir: str, schema_name: str = DEFAULT_SCHEMA,
                 table_name: str = DEFAULT_TABLE, now: dt.datetime = DEFAULT_NOW,
                 export_root: str | None = None) -> DataFrame:
    """When the freshness check passes, write the whole table to ``<export_root>/<yyyyMMdd>`` (Chicago date of
    ``now``) and return what was exported; otherwise write nothing and return no rows."""
    table = read_table(spark, tables_dir, table_name)
    # The gate is one row; the decision is taken before any row of the table is read.
    if not load_freshness_check(spark, tables_dir, schema_name, table_name, now).first()["passed"]:
        return table.limit(0)
    return written(table, f"{export_root or fresh_dir(spark, 'dated-export')}/{export_folder(now)}")


def consent_distinct_phones_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Valid lines and estimated distinct phone numbers per batch and source."""
    from stewardry.plans.consent_prepare import classified_lines, flatten_valid
    flat = flatten_valid(classified_lines(read_table(spark, tables_dir, "consent_lines")))
    return flat.groupBy("batch_id", "source").agg(
        F.count(F.lit(1)).alias("valid_lines"), F.approx_count_distinct("phoneNumber", rsd).alias("approx_phones"))
