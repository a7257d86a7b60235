"""Jobs that audit a data folder: what leaks past redaction, who reads sensitive tables, what undocumented data holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.operators import access, joinability
from scrubframe.operators.json_docs import json_strings
from scrubframe.operators.json_fields import json_field_catalog
from scrubframe.operators.residual import known_values, residual_leaks
from scrubframe.plans.export_jobs import export_all_tables
from scrubframe.plans.redaction_jobs import sensitive_columns
from scrubframe.sources.namespace import DATASET_TABLES, full_namespace, read_table
from scrubframe.sources.storage import output_dir

SEARCHED_TABLES = tuple(t for t in DATASET_TABLES if t != "key_specs")

#: Columns whose every value is personal or secret.
KNOWN_COLUMNS = {
    "members": ("email", "phone", "ssn", "credit_card", "stripe_key", "session_jwt", "last_ip"),
    "service_accounts": ("db_password", "user_api_key", "oauth_token"),
}


def audit_residual_leaks(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the share-safe copy of every table, then find which known values still stand in it."""
    base = output_dir(spark, "residual_leak_audit", target)
    export_all_tables(spark, data_dir, base)
    copy = {t: spark.read.parquet(f"{base}/{t}") for t in SEARCHED_TABLES}
    copy["webhook_payloads"] = copy["webhook_payloads"].withColumn("body", json_strings(F.col("body")))
    return residual_leaks(known_values({t: read_table(spark, data_dir, t) for t in KNOWN_COLUMNS}, KNOWN_COLUMNS), copy)


def audit_sensitive_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which database users read tables that hold sensitive data, how often, when, and which kinds."""
    return access.sensitive_access(read_table(spark, data_dir, "query_log"), SEARCHED_TABLES, sensitive_columns(spark, data_dir))


def catalog_webhook_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the webhook bodies at any depth, with its types, frequency and kinds of sensitive values."""
    return json_field_catalog(read_table(spark, data_dir, "webhook_payloads"), F.col("body"))


def find_joinable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the stored tables can be joined: which columns share values with which key columns."""
    return joinability.joinable_columns({t: read_table(spark, data_dir, t) for t in full_namespace(data_dir).tables})
