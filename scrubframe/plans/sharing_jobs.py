"""Jobs that hand data to readers outside the team: a safe catalog, member records, a credential register.

Whatever they write is redacted first. Jobs that write take a ``target`` folder, or use one
under the session's shared checkpoint location, and replace what an earlier run left there.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scrubframe.functions.html_text import decode_references
from scrubframe.functions.rules import LABELS
from scrubframe.functions.text import placeholder_labels
from scrubframe.operators.credentials import credential_register
from scrubframe.operators.json_docs import is_json, redact_json
from scrubframe.operators.redact import redact_table, scrub_text_columns
from scrubframe.operators.reports import label_mask, labels_found, labels_of_mask
from scrubframe.operators.sampling import seeded_order
from scrubframe.plans.redaction_jobs import redact_members, shareable_table
from scrubframe.sources.catalog import stored_tables
from scrubframe.sources.namespace import DATASET_TABLES, read_table
from scrubframe.sources.sinks import EXACT_TIMES, write_json_lines, write_parquet
from scrubframe.sources.storage import output_dir

SAFE_SCHEMA = "safe"
TABLES_AT_ONCE = 4


def members_in_seeded_order(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Redacted members with their place in a random order that any engine can repeat."""
    return seeded_order(redact_members(spark, data_dir), "member_id", seed)


def redact_unescaped_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages scrubbed after decoding their character references, which can hide the quotes around a secret."""
    pages = read_table(spark, data_dir, "pages")
    return scrub_text_columns(pages.select("page_id", "url", decode_references("html").alias("content")), ["url", "content"])


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct credential in the operator's tables, by fingerprint, so that it can be rotated."""
    return credential_register({t: read_table(spark, data_dir, t) for t in DATASET_TABLES if t != "key_specs"})


def _variant_loader(spark: SparkSession) -> SparkSession:
    """A session of its own for Variants: objects may repeat a member name, as in JSON, and Python gets documents by the megabyte."""
    loader = spark.newSession()
    loader.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    loader.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1m")
    return loader


def load_variant_documents(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load webhook bodies into a Variant column and scrub it; bodies that are not JSON are set aside.

    Writes ``documents`` (``document`` is a Variant) and ``quarantine`` (the body
    redacted as text) under the target folder. JSON that no Variant can hold, such as
    thousands of nested arrays, is quarantined too. Returns the documents as JSON text.
    """
    base = output_dir(spark, "variant_documents", target)
    loader = _variant_loader(spark)
    hooks = read_table(loader, data_dir, "webhook_payloads").select("payload_id", "received_at", "body")
    loaded = hooks.withColumn("document", F.when(is_json(F.col("body")), F.try_parse_json("body")))
    fits = F.col("body").isNull() | F.col("document").isNotNull()
    write_parquet(redact_table(loaded.filter(fits).select("payload_id", "received_at", "document")), f"{base}/documents")
    write_parquet(loaded.filter(~fits).select("payload_id", redact_json(F.col("body")).alias("body")), f"{base}/quarantine")
    written = spark.read.parquet(f"{base}/documents")
    return written.select("payload_id", "received_at", F.to_json("document").alias("document"))


def _listed(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """Per member, its rows as a list of structs, ordered by their first column."""
    return rows.groupBy("member_id").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name))


def write_member_context(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One redacted record for each member, with profiles, accounts and log activity, written as JSON lines.

    Log messages are reduced to a set of labels before they are shuffled, and
    repeated deliveries are folded by record first, so that a member who owns much of
    the log costs no more than others.
    """
    def table(name: str, *columns) -> DataFrame:
        return redact_table(read_table(spark, data_dir, name).select("member_id", *columns))

    members = table("members", "full_name", "email", "notes")
    profiles = table("member_profiles", "profile_id", "profile.display_name", "profile.email", "updated_at")
    accounts = table("service_accounts", "account_id", "account_name", "db_password", "city")
    logs = scrub_text_columns(read_table(spark, data_dir, "app_logs").select("member_id", "log_id", "ts", "message"), ["message"])
    logs = logs.select("member_id", "log_id", "ts", F.coalesce(label_mask(placeholder_labels("message")), F.lit(0)).alias("mask"))
    records = logs.groupBy("member_id", "log_id").agg(F.max("ts").alias("ts"), F.bit_or("mask").alias("mask"))
    activity = records.groupBy("member_id").agg(F.count("*").alias("log_records"), F.max("ts").alias("last_log_ts"), F.bit_or("mask").alias("mask"))
    found = (
        members.join(_listed(profiles, "profiles", "profile_id", "display_name", "email", "updated_at"), "member_id", "left")
        .join(_listed(accounts, "accounts", "account_id", "account_name", "db_password", "city"), "member_id", "left")
        .join(activity, "member_id", "left")
    )
    none = F.array()
    context = found.select(
        "member_id", "full_name", "email", "notes",
        F.coalesce("profiles", none.cast(found.schema["profiles"].dataType)).alias("profiles"),
        F.coalesce("accounts", none.cast(found.schema["accounts"].dataType)).alias("accounts"),
        F.coalesce("log_records", F.lit(0)).cast("long").alias("log_records"),
        "last_log_ts",
        labels_of_mask(F.coalesce("mask", F.lit(0)).cast("long")).alias("leaked_labels"),
    )
    path = output_dir(spark, "member_context", target)
    write_json_lines(context, path)
    return spark.read.schema(context.schema).options(**EXACT_TIMES).json(path)


def publish_safe_catalog(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish every table found in the data folder, redacted, in catalog schema ``safe``.

    Tables and their columns are those that are stored now: a rerun replaces what was published
    before, and drops tables that are no longer stored. Each table's comment lists
    the kinds of placeholders in it, gathered while it is written, and its row count is kept as catalog
    statistics, for which Spark reads only file footers. Several tables are published at a time.
    Returns what the catalog then says of each table.
    """
    base = output_dir(spark, "safe_catalog", target)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {SAFE_SCHEMA} LOCATION '{base}'")
    names = stored_tables(spark, data_dir)
    for old in spark.catalog.listTables(SAFE_SCHEMA):
        if not old.isTemporary and old.name not in {n.lower() for n in names}:
            spark.sql(f"DROP TABLE {SAFE_SCHEMA}.`{old.name}`")
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        rows = list(pool.map(lambda name: _publish(spark, data_dir, name, base), names))
    return spark.createDataFrame(
        rows, "schema_name string, table_name string, columns array<struct<name:string,type:string>>, row_count bigint, comment string"
    )


def _publish(spark: SparkSession, data_dir: str, name: str, base: str) -> tuple:
    """Publish one table, and read back what the catalog says of it."""
    table, seen = f"{SAFE_SCHEMA}.`{name}`", Observation()
    rows = shareable_table(spark, data_dir, name, any_columns=True)
    rows.observe(seen, labels_found(rows).alias("labels")).write.mode("overwrite").option("path", f"{base}/{name}").saveAsTable(table)
    labels = [label for bit, label in enumerate(sorted(LABELS)) if seen.get["labels"] >> bit & 1]
    comment = "'" + ", ".join(labels) + "'" if labels else "NULL"
    spark.sql(f"COMMENT ON TABLE {table} IS {comment}")
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
    entry = json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])
    columns = [(f.name, f.dataType.simpleString()) for f in spark.table(table).schema]
    return SAFE_SCHEMA, name, columns, entry["statistics"]["num_rows"], entry.get("comment") or None


def write_member_webhooks(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """All webhook bodies about each member as one redacted history, oldest first.

    A body is about the member whose id is the number at ``data.customer.id``. Bodies that
    are no JSON, or have no such number, are left out, and so are unknown members. The
    history is written with its bodies as an array of Variants; the result has them as JSON text.
    """
    base = output_dir(spark, "member_webhooks", target)
    loader = _variant_loader(spark)
    hooks = read_table(loader, data_dir, "webhook_payloads").select("payload_id", "received_at", "body")
    document = F.when(is_json(F.col("body")), F.try_parse_json("body"))
    number = F.try_variant_get("document", "$.data.customer.id", "variant")
    kind = F.schema_of_variant(number)
    about = F.when(kind.rlike(r"^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get("document", "$.data.customer.id", "decimal(38,9)"))
    found = hooks.withColumn("document", document).select("payload_id", "received_at", "document", about.alias("customer"))
    members = read_table(loader, data_dir, "members").select("member_id", F.col("member_id").cast("decimal(38,9)").alias("customer")).dropDuplicates(["member_id"])
    entry = F.struct("received_at", "payload_id", F.to_json("document").alias("body"))
    history = found.join(members, "customer").groupBy("member_id").agg(
        F.count("*").alias("payloads"), F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"), F.sort_array(F.collect_list(entry)).alias("entries")
    )
    documents = F.transform("entries", lambda e: F.parse_json(e["body"]))
    write_parquet(redact_table(history.withColumn("documents", documents).drop("entries")), base)
    return spark.read.parquet(base).withColumn("documents", F.transform("documents", lambda d: F.to_json(d)))
