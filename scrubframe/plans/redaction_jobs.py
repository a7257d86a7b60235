"""Redaction jobs over the tables of a data folder.

Every job takes the Spark session and the folder holding the tables, reads
what it needs with the declared schemas, and returns a DataFrame. Jobs that
share data write it to an output folder first (``target``, or a folder under
the session's shared checkpoint location) and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.functions.rules import LABELS
from scrubframe.functions.text import guarded_rule, redact_value
from scrubframe.operators import estimates, reports
from scrubframe.operators.json_docs import redact_json
from scrubframe.operators.redact import (
    mask_secret_columns,
    redact_nested,
    redact_table,
    scrub_text_columns,
)
from scrubframe.sources.namespace import DATASET_TABLES, read_table

MEMBER_TEXT_COLUMNS = (
    "full_name",
    "email",
    "phone",
    "ssn",
    "credit_card",
    "stripe_key",
    "session_jwt",
    "last_ip",
    "notes",
)


# ---------------------------------------------------------------- free text


def redact_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log messages after the full ordered rule list: ``log_id, message``."""
    logs = read_table(spark, data_dir, "app_logs").select("log_id", "message")
    return scrub_text_columns(logs, ["message"])


def redact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared documents with personal data and secrets removed from ``text``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    return scrub_text_columns(docs, ["text"])


def redact_pages_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw HTML and URLs of web pages after the rules, with entities left encoded."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return scrub_text_columns(pages, ["url", "html"])


def redact_log_labels(spark: SparkSession, data_dir: str, labels=("email", "phone")) -> DataFrame:
    """Log messages after only the rules with the chosen labels, in list order."""
    logs = read_table(spark, data_dir, "app_logs").select("log_id", "message")
    return scrub_text_columns(logs, ["message"], tuple(labels))


def redact_logs_until_stable(spark: SparkSession, data_dir: str, max_passes: int = 10) -> DataFrame:
    """Apply the rule list again until a pass changes nothing: ``log_id, message, passes``.

    After the first pass, the rules run only on rows the previous pass changed,
    so the usual text pays for one or two passes, not ``max_passes``.
    """
    logs = read_table(spark, data_dir, "app_logs").select("log_id", "message")
    df = logs.select("log_id", F.col("message").alias("text"), F.lit(0).alias("passes"), F.lit(True).alias("live"))
    for k in range(max_passes):
        if k == 0:
            # The first pass touches every row: staged projections, compiled code.
            df = scrub_text_columns(df.withColumn("next", F.col("text")), ["next"])
        else:
            # Later passes touch only rows still changing: one folded expression each,
            # which keeps the generated code of the whole plan small.
            df = df.withColumn("next", F.when(F.col("live"), redact_value("text")).otherwise(F.col("text")))
        changed = F.col("live") & F.col("text").isNotNull() & (F.col("next") != F.col("text"))
        df = df.select(
            "log_id",
            F.col("next").alias("text"),
            (F.col("passes") + F.when(changed, 1).otherwise(0)).alias("passes"),
            changed.alias("live"),
        )
    return df.select("log_id", F.col("text").alias("message"), F.col("passes").cast("int"))


def redact_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat turns with personal data and secrets removed from their text."""
    turns = read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
    return scrub_text_columns(turns, ["text"])


def redact_event_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event payloads (JSON text) scrubbed at any depth, secret-named members masked."""
    events = read_table(spark, data_dir, "events")
    return events.select("event_id", "event_type", redact_json(F.col("props")).alias("props"))


def _logs_with_rule(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    logs = read_table(spark, data_dir, "app_logs")
    return logs.select("log_id", guarded_rule("message", rule).alias("message"))


def redact_private_key_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """PEM private-key blocks in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "private_key")


def redact_jwt_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-segment web tokens in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "jwt")


def redact_anthropic_key_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with the sk-ant- prefix in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "anthropic_key")


def redact_openai_key_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with the sk- or sk-proj- prefix in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "openai_key")


def redact_stripe_key_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment-vendor keys in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "stripe_key")


def redact_github_token_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-host tokens in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "github_token")


def redact_slack_token_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat tokens with xox prefixes in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "slack_token")


def redact_aws_access_key_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud access key ids in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "aws_access_key")


def redact_google_api_key_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """API keys starting AIza in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "google_api_key")


def redact_google_oauth_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """OAuth access tokens starting ya29. in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "google_oauth")


def redact_secret_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of secret-named key=value pairs in log messages replaced, keys kept."""
    return _logs_with_rule(spark, data_dir, "secret")


def redact_bearer_token_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorization scheme values in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "bearer_token")


def redact_credit_card_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-like runs of 13 to 19 digits in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "credit_card")


def redact_ssn_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """US social security numbers in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "ssn")


def redact_email_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email addresses in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "email")


def redact_phone_intl_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """International phone numbers with a leading + in log messages replaced."""
    return _logs_with_rule(spark, data_dir, "phone_intl")


def redact_phone_us_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """US-style 3-3-4 phone numbers in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "phone_us")


def redact_ipv4_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dotted-quad IPv4 addresses in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "ipv4")


def redact_ipv6_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPv6 addresses in log messages replaced by their placeholder."""
    return _logs_with_rule(spark, data_dir, "ipv6")


# ---------------------------------------------------------------- tables


def redact_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members table with every column fully redacted."""
    return redact_table(read_table(spark, data_dir, "members"), True)


def mask_service_account_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service accounts with every secret-named column masked, whatever its type."""
    return mask_secret_columns(read_table(spark, data_dir, "service_accounts"))


def mask_service_account_secrets_except_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`mask_service_account_secrets`, leaving ``token_count`` unmasked."""
    return mask_secret_columns(read_table(spark, data_dir, "service_accounts"), exclude=["token_count"])


def redact_service_accounts(spark: SparkSession, data_dir: str, switch: object = "Yes") -> DataFrame:
    """Service accounts fully redacted when ``switch`` is on, unchanged when off."""
    return redact_table(read_table(spark, data_dir, "service_accounts"), switch)


def redact_member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested member profiles scrubbed at every depth, shape kept."""
    return redact_nested(read_table(spark, data_dir, "member_profiles"))


def redact_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statement log with every text column scrubbed, ready to share."""
    return redact_table(read_table(spark, data_dir, "query_log"), True)


def redact_webhook_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Webhook bodies scrubbed at any depth of their JSON; other text columns scrubbed."""
    return _shareable(read_table(spark, data_dir, "webhook_payloads"), "webhook_payloads")


def _shareable(rows: DataFrame, name: str) -> DataFrame:
    if name != "webhook_payloads":
        return redact_table(rows)
    return redact_table(rows.withColumn("body", redact_json(F.col("body"))), keep=["body"])


def shareable_table(spark: SparkSession, data_dir: str, name: str, *, any_columns: bool = False) -> DataFrame:
    """The share-safe form of any stored table: JSON bodies of webhooks scrubbed as JSON, all else by column.

    With ``any_columns`` it may have other columns than those declared; they are redacted too.
    """
    return _shareable(read_table(spark, data_dir, name, any_columns=any_columns), name)


def redacted_dataset_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Each of the operator's tables (except the key list) in its share-safe form."""
    return {t: shareable_table(spark, data_dir, t) for t in DATASET_TABLES if t != "key_specs"}


# ---------------------------------------------------------------- reports


def members_redaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What redacting members changes, per column and label, without raw values."""
    return reports.redaction_report(redact_members(spark, data_dir), MEMBER_TEXT_COLUMNS)


def members_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column of members: NULL, changed and unchanged rows."""
    members = read_table(spark, data_dir, "members")
    return reports.redaction_change_summary(members, MEMBER_TEXT_COLUMNS)


def sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of which tables hold which kinds of sensitive values, in how many rows."""
    return reports.sensitive_column_inventory(redacted_dataset_tables(spark, data_dir))


def shared_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which text columns of the shared tables hold which kinds of sensitive values, in how many rows."""
    documents = scrub_text_columns(read_table(spark, data_dir, "documents"), ["text", "lang", "source"])
    pages = scrub_text_columns(read_table(spark, data_dir, "pages"), ["url", "html"])
    return reports.sensitive_column_inventory(
        {
            "documents": documents,
            "pages": pages,
            "conversations": redact_conversations(spark, data_dir),
            "events": redact_event_props(spark, data_dir),
        }
    )


def _redacted_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = read_table(spark, data_dir, "app_logs").select("log_id", "ts", "service", "member_id", "message")
    return scrub_text_columns(logs, ["message"])


def log_leak_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily records exposing each label per service, copies counted once."""
    return reports.leak_trend_daily(_redacted_logs(spark, data_dir))


def member_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: distinct log records exposing sensitive values, and which labels."""
    return reports.member_exposure_counts(_redacted_logs(spark, data_dir))


def log_label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated share of log rows exposing each label, from a sample."""
    logs = read_table(spark, data_dir, "app_logs")
    return estimates.label_prevalence(logs, "message", estimates.sample_fraction(logs.count()), labels=LABELS)


def leaked_email_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct email addresses in each service's log messages."""
    logs = read_table(spark, data_dir, "app_logs")
    return estimates.approx_distinct_emails(logs, "service", "message")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MASKED = "'[REDACTED:secret]'"
MASKED_SERVICE_ACCOUNTS_SQL = f"""
SELECT account_id, member_id, account_name,
       CASE WHEN db_password IS NULL OR db_password = '' THEN db_password ELSE {_MASKED} END AS db_password,
       CASE WHEN user_api_key IS NULL OR user_api_key = '' THEN user_api_key ELSE {_MASKED} END AS user_api_key,
       CASE WHEN oauth_token IS NULL OR oauth_token = '' THEN oauth_token ELSE {_MASKED} END AS oauth_token,
       CASE WHEN token_count IS NULL THEN NULL ELSE {_MASKED} END AS token_count,
       CASE WHEN secret_amount IS NULL THEN NULL ELSE {_MASKED} END AS secret_amount,
       CASE WHEN is_secret IS NULL THEN NULL ELSE {_MASKED} END AS is_secret,
       city, rotated_at
FROM service_accounts
"""
MASKED_SERVICE_ACCOUNTS_EXCEPT_COUNTS_SQL = MASKED_SERVICE_ACCOUNTS_SQL.replace(
    f"CASE WHEN token_count IS NULL THEN NULL ELSE {_MASKED} END AS token_count", "token_count"
)
